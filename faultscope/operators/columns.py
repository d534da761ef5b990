"""Column-level helpers that fail loudly instead of silently ignoring a typo.

Spark's ``drop`` and ``withColumnsRenamed`` skip names that do not exist; a
job that drops or renames a column that is not there has usually misread its
input, so these raise instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _require(df: DataFrame, names) -> None:
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise KeyError(f"unknown columns {unknown}; available: {df.columns}")


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove the named columns; an unknown name is an error."""
    _require(df, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by ``{old: new}``; an unknown old name is an error."""
    _require(df, mapping)
    return df.withColumnsRenamed(mapping)
