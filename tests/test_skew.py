"""Keys and groups that hold much of the data are spread over tasks, with unchanged results."""

from __future__ import annotations

from pyspark.sql import functions as F
from faultscope.operators.interpolation import neighbours
from faultscope.operators.joins import KEY_PARTS, join_per_key
from faultscope.operators.quality import redelivered_rows
from faultscope.plans.quality import log_file_inventory
from faultscope.sources.log import parts_for
from faultscope.sources.tables import read_failure_log


def test_lines_of_one_sensor_are_joined_in_many_tasks(spark):
    lines = spark.range(4000).select(F.lit("a.log").alias("log_file"), F.col("id").alias("line_no"), F.lit(7).alias("sensor_id"))
    stats = spark.createDataFrame([(7, 1.5)], "sensor_id int, mean double")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        tasks = join_per_key(lines, stats, "sensor_id").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in tasks) == 4000
    assert len(tasks) > 3 and max(r["count"] for r in tasks) < 2000 and KEY_PARTS > 1


def test_redelivered_rows_compare_nulls_as_values(spark):
    rows = [(1, "a", None), (1, "a", None), (2, "a", 1), (2, "a", None), (3, None, 1), (3, None, 1), (3, "b", 1), (4, "x", 1)]
    found = redelivered_rows(spark.createDataFrame(rows, "k int, t string, n int"), ["k"]).collect()
    assert {r.k: (r.copies, r.identical) for r in found} == {1: (2, True), 2: (2, False), 3: (3, False)}


def test_repeated_rows_of_a_small_table_are_not_broadcast(spark):
    lines = spark.range(100).select(F.lit("a.log").alias("log_file"), F.col("id").alias("line_no"), F.col("id").alias("sensor_id"))
    joined = join_per_key(lines, spark.range(50).select(F.col("id").alias("sensor_id"), F.lit(True).alias("known")), "sensor_id", "left")
    assert joined.where("known").count() == 50 and joined.count() == 100
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_work_per_file_is_not_merged_into_few_tasks(spark, sf_small):
    log = read_failure_log(spark, sf_small)
    assert log_file_inventory(spark, sf_small).rdd.getNumPartitions() == parts_for(log) >= 16


def test_only_points_to_fill_are_looked_up(spark):
    rows = [(1, us, 0, float(us), us == 3) for us in range(1, 6) if us != 3] + [(1, 3, 0, None, True)]
    (found,) = neighbours(spark.createDataFrame(rows, "k int, us long, bucket long, v double, wanted boolean"), "k", ["v"]).collect()
    assert (found.us, found.v_before.value, found.v_after.value) == (3, 2.0, 4.0)
