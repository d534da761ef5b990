"""Bringing a stored table in line with a newly delivered full list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.sinks.snapshots import SnapshotTable


class AmbiguousKeyError(ValueError):
    """A list to be synchronised has a null key or the same key twice."""


def require_unique_key(rows: DataFrame, key: str, what: str) -> None:
    bad = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) | F.col(key).isNull()).first()
    if bad is not None:
        raise AmbiguousKeyError(f"{what} has {bad['n']} rows with {key} {bad[key]}")


def compare_lists(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """One row per key of either list: key, ``action``, the delivered values and the stored row's ``file``.

    ``action`` is inserted, updated, deleted or unchanged. Values compare
    exactly; null equals null.
    """
    values = [c for c in delivered.columns if c != key]
    old = stored.select(key, "file", F.struct(*values).alias("old"))
    new = delivered.select(key, F.struct(*values).alias("new"))
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    action = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").when(same, "unchanged").otherwise("updated")
    return old.join(new, key, "full").select(key, action.alias("action"), "new.*", "file")


def sync_table(table: SnapshotTable, delivered: DataFrame, key: str) -> DataFrame:
    """Make the stored table equal ``delivered``, a complete list with one row per ``key``; returns key and ``action``.

    New records are added, differing ones changed and missing ones deleted, all
    in one new snapshot. Only files that hold a changed or deleted record are
    written anew. If nothing differs, nothing is written. A run that stops
    half-way leaves the earlier table.
    """
    delivered = delivered.select(*table.schema.fieldNames())
    require_unique_key(delivered, key, "the delivered list")
    live = table.files().checkpoint()
    compared = compare_lists(table.read(live, with_file=True), delivered, key).checkpoint()
    changed = compared.where("action != 'unchanged'")
    if not changed.isEmpty():
        affected = changed.where("file is not null").select("file").distinct()
        rewritten = compared.where("action != 'deleted'").join(affected, "file", "left_semi")
        rows = rewritten.unionByName(compared.where("action = 'inserted'"))
        new = table.stage(rows.repartitionByRange(key))
        table.commit(live.join(affected, "file", "left_anti").unionByName(new))
    return compared.select(key, "action")
