"""Stored dashboard figures against a full recount."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import duckdb_rows
from tillflow.plans import summaries
from tillflow.sources.warehouse import Warehouse

SALE = "branch_name string, order_id string, order_time timestamp_ntz, total_price double, payment_method string"


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_figures_equal_a_full_recount(spark, request, which):
    base = request.getfixturevalue(which)
    got = {tuple(r[:3]): r for r in summaries.refresh_sales_summary(spark, base).collect()}
    want = duckdb_rows(base, summaries.SALES_SUMMARY_EXACT_SQL)[1]
    assert set(got) == {tuple(w[:3]) for w in want} and len(got) == len(want)
    for w in want:
        row = got[tuple(w[:3])]
        assert row.sales == w[3]
        assert (row.revenue, row.avg_spend) == pytest.approx((w[4], w[5]))
        assert row.orders == pytest.approx(w[6], rel=0.05)
        assert row.median_spend == pytest.approx(w[7], rel=0.05)


def _sales(spark, day, totals):
    return spark.createDataFrame([("Oxby", f"{day}-{i}", day, total, "CASH") for i, total in enumerate(totals)], SALE)


def test_a_refresh_reads_only_new_loads_and_survives_a_stop(spark, tmp_path, monkeypatch):
    warehouse, summary = Warehouse(spark, str(tmp_path / "warehouse")), summaries.SalesSummary(spark, str(tmp_path / "summary"))
    assert summary.figures().count() == 0
    warehouse.seed({"dw_transactions": _sales(spark, dt.datetime(2022, 3, 1), [2.0, 4.0, None, 0.0, -3.0])})
    summary.refresh(warehouse)
    warehouse.load("next", {"dw_transactions": _sales(spark, None, [None]).unionByName(_sales(spark, dt.datetime(2022, 3, 2), [9.0]))})
    new = warehouse.read("dw_transactions", after=0)
    assert new.count() == 2
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert warehouse.runs()["next"] in plan.split("PartitionFilters: ")[1].split("]")[0]  # other loads' files stay shut

    write = summaries.SalesSummary._write

    def stop(self, rows, name, attempt):
        if name == "orders":
            raise OSError("lost")
        write(self, rows, name, attempt)
    monkeypatch.setattr(summaries.SalesSummary, "_write", stop)
    with pytest.raises(OSError):
        summary.refresh(warehouse)
    monkeypatch.undo()
    for _ in range(2):  # the second one finds nothing new
        summary.refresh(warehouse)
        got = {tuple(r)[:3]: tuple(r)[3:] for r in summary.figures().collect()}
        march = dt.date(2022, 3, 1)
        assert got["all", None, None] == (7, 12.0, 2.4, 7.0, 2.0)
        assert got["month", None, march] == got["branch_month", "Oxby", march] == (6, 12.0, 2.4, 6.0, 2.0)
        assert got["month", None, None] == (1, 0.0, None, 1.0, None)
    assert len(summary.runs()) == 2
