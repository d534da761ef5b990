"""Models learned from the failure log: reading clusters, anomaly scores and a failure forecast.

Training uses Spark's distributed aggregates and MLlib; the learned
parameters are a handful of numbers, and scoring every line is a projection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.operators.joins import match, sensor_counts
from faultscope.plans.inputs import Inputs
from faultscope.session import new_work_dir
from faultscope.sinks.storage import read_table, write_table
from faultscope.sources.log import LINE_KEY, parts_for

# Upper 0.1% points of the chi-square distribution with 2 and 1 degrees of
# freedom: a squared Mahalanobis distance above them is flagged.
CHI2_999_DF2 = 13.815510557964274
CHI2_999_DF1 = 10.827566170662733

READINGS_TABLE = "readings_to_cluster"


def reading_kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 42, max_iter: int = 30) -> DataFrame:
    """Assign every line with both readings to one of ``k`` clusters of standardised (temperature, vibration).

    The readings are stored once, so the k-means passes read two columns of
    them, in splits of bounded size, instead of parsing the log again.
    Output: log_file, line_no, temperature, vibration, cluster, and the
    cluster centre in reading units.
    """
    location = new_work_dir(spark, "readings")
    rows = Inputs(spark, data_dir).failures_where(F.col("temperature").isNotNull() & F.col("vibration").isNotNull())
    rows = rows.where(~F.isnan("temperature") & ~F.isnan("vibration")).select("log_file", "line_no", "temperature", "vibration")
    write_table(rows, location, READINGS_TABLE, partition_by=[])
    readings = read_table(spark, location, READINGS_TABLE)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["temperature", "vibration"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
        ]
    )
    # Training keeps its rows in memory, so they are dealt over more tasks than the compact files have splits. One split is small.
    training = readings if readings.rdd.getNumPartitions() == 1 else readings.repartition(parts_for(readings), *LINE_KEY)
    model = pipeline.fit(training)
    assigned = model.transform(readings).select("log_file", "line_no", "temperature", "vibration", F.col("cluster").cast("int"))
    centres = assigned.groupBy("cluster").agg(
        F.avg("temperature").alias("centre_temperature"), F.avg("vibration").alias("centre_vibration")
    )
    return assigned.join(F.broadcast(centres), "cluster").select(
        "log_file", "line_no", "temperature", "vibration", "cluster", "centre_temperature", "centre_vibration"
    )


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cleaned line by the squared Mahalanobis distance of its readings.

    Mean and covariance of (temperature, vibration) are learned from all lines
    in one aggregate. A line missing one reading is scored on the other alone;
    a line missing both gets a null score. ``anomaly`` marks scores above the
    0.1% tail of the matching chi-square distribution.
    """
    lines = Inputs(spark, data_dir).failures
    t = F.when(~F.isnan("temperature"), F.col("temperature"))
    v = F.when(~F.isnan("vibration"), F.col("vibration"))
    clean = lines.select("log_file", "line_no", "sensor_id", t.alias("temperature"), v.alias("vibration"))
    model = clean.agg(
        F.avg("temperature").alias("mt"),
        F.avg("vibration").alias("mv"),
        F.var_pop("temperature").alias("vt"),
        F.var_pop("vibration").alias("vv"),
        F.covar_pop(F.col("temperature"), F.col("vibration")).alias("cov"),
    ).first()
    mt, mv, vt, vv, cov = (float(model[c] or 0.0) for c in ("mt", "mv", "vt", "vv", "cov"))
    det = vt * vv - cov * cov
    dt = F.col("temperature") - F.lit(mt)
    dv = F.col("vibration") - F.lit(mv)
    both = (dt * dt * F.lit(vv) - F.lit(2 * cov) * dt * dv + dv * dv * F.lit(vt)) / F.lit(det) if det > 0 else F.lit(None)
    only_t = dt * dt / F.lit(vt) if vt > 0 else F.lit(None)
    only_v = dv * dv / F.lit(vv) if vv > 0 else F.lit(None)
    has_t, has_v = F.col("temperature").isNotNull(), F.col("vibration").isNotNull()
    score = F.when(has_t & has_v, both).when(has_t, only_t).when(has_v, only_v)
    limit = F.when(has_t & has_v, F.lit(CHI2_999_DF2)).otherwise(F.lit(CHI2_999_DF1))
    scored = clean.withColumn("score", score.cast("double"))
    return scored.withColumn("anomaly", F.coalesce(F.col("score") > limit, F.lit(False)))


def _month_index(ym: Column) -> Column:
    return (F.floor(ym / 100) * 12 + ym % 100 - 1).cast("bigint")


def _first_day(month: Column) -> Column:
    return F.make_date((F.floor(month / 12)).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def failure_forecast_next_month(spark: SparkSession, data_dir: str, through: int | None = None) -> DataFrame:
    """Forecast every equipment's matched failures for the month after the log's history.

    History is the longest run of consecutive months holding log lines (stray
    months from wrong device clocks fall outside it), up to ``through``
    (year * 100 + month) where given. The forecast is the equipment's failures
    per day of that history times the days of the coming month. On held-out
    months this comes closer than a fitted trend, the last month or the plain
    monthly mean. Equipment without failures in the history forecasts 0.
    """
    inp = Inputs(spark, data_dir)
    wanted = F.col("log_ts").isNotNull() if through is None else F.col("year_month") <= through
    counts = sensor_counts(inp.failures_where(wanted), "year_month").withColumn("m", _month_index(F.col("year_month")))
    # One row per month of the log: a tiny table ordered in one task.
    islands = counts.select("m").distinct().withColumn("island", F.col("m") - F.row_number().over(Window.orderBy("m")))
    runs = islands.groupBy("island").agg(F.min("m").alias("start"), F.max("m").alias("end"))
    best = runs.orderBy((F.col("end") - F.col("start")).desc(), F.col("end").desc()).limit(1)
    start, end = best.select("start").scalar(), best.select("end").scalar()

    in_run = counts.where((F.col("m") >= start) & (F.col("m") <= end))
    totals = match(in_run, inp.mapping_inner).groupBy("equipment_id").agg(F.sum("n").alias("failures"))
    known = inp.equipment.select("equipment_id").where(F.col("equipment_id").isNotNull()).distinct()
    coming, following = _first_day(end + 1), _first_day(end + 2)
    per_day = F.col("failures") / F.date_diff(coming, _first_day(start))
    return known.join(totals, "equipment_id", "left").na.fill(0, ["failures"]).select(
        "equipment_id",
        (F.year(coming) * 100 + F.month(coming)).cast("int").alias("forecast_month"),
        (end - start + 1).cast("bigint").alias("history_months"),
        F.col("failures").cast("bigint").alias("history_failures"),
        (per_day * F.date_diff(following, coming)).cast("double").alias("forecast_failures"),
    )
