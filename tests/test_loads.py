"""Stored tables: round trips, write modes, partition rewrites, incremental ingest."""

from __future__ import annotations

import uuid

import pytest

from faultscope.operators.cleaning import failure_rows
from faultscope.sources.tables import read_failure_log


def fresh(tmp_path) -> str:
    return str(tmp_path / f"store-{uuid.uuid4().hex[:8]}")


def test_months_are_gathered_by_the_shuffle_that_removes_copies(spark, sf_small):
    plan = failure_rows(read_failure_log(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == plan.count("Exchange hashpartitioning(year_month") == 1
