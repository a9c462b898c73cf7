"""Plan shape and partitioning invariants of the jobs."""

from __future__ import annotations

import re

import pytest
from tillflow.plans import incremental, loading, normalizing

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def test_scan_prunes_columns_and_pushes_missing_value_filters(spark, tiny_dir):
    plan = normalizing.clean_sales(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "customer_name" not in plan and "card_number" not in plan
    assert "PushedFilters: [IsNotNull(order_time)" in plan


@pytest.mark.parametrize("job", [incremental.direct_load_uploads, normalizing.normalize_basket_compat,
                                 loading.load_staged_messages], ids=lambda j: j.__name__)
def test_results_do_not_depend_on_shuffle_partitions(spark, tiny_dir, job):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = job(spark, tiny_dir).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        b = job(spark, tiny_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def _plan(rows) -> str:
    """The plan before it runs, each step once."""
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [incremental.rebuild_basket_from_archive, incremental.new_basket_rows], ids=lambda j: j.__name__)
def test_basket_rows_move_once_by_order(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning(order_id" in plan
