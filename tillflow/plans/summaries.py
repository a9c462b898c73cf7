"""Dashboard figures kept up to date from stored partial results.

A refresh reads only the sales of loads that came after the last one and adds
them to what is stored: counts and exact revenue by size of sale, and sketches
of the order keys. The stored part has one row for each café, month and size of
sale, however many sales or loads there were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.plans.incremental import ORDERED_INCREMENTAL_LOAD_SQL
from tillflow.plans.jobs import open_warehouse, run_direct_load
from tillflow.session import work_folder
from tillflow.sources.commits import CommittedTables
from tillflow.sources.tables import Tables
from tillflow.sources.warehouse import Warehouse

SUMMARY_SCHEMAS = {
    "amounts": "branch_name string, month date, size int, sales long, revenue decimal(38,6)",
    "orders": "branch_name string, month date, orders binary",
}
#: Sales of one size differ by at most this factor, which bounds the error of a median.
SIZE_STEP = 1.02
#: Sketches of 2^14 registers: a standard error of 0.8 %.
SKETCH_BITS = 14
# Beyond the logarithm of any amount, so that positive and negative sizes stay apart.
_SIZE_OFFSET = 10_000


def _size(amount: Column) -> Column:
    """A number that grows with the amount, equal for amounts of about one size."""
    steps = F.round(F.log(F.abs(amount).cast("double")) / F.log(F.lit(SIZE_STEP))).cast("int")
    return F.when(amount == 0, 0).when(amount > 0, steps + _SIZE_OFFSET).when(amount < 0, -steps - _SIZE_OFFSET)


def _sum_amounts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("branch_name", "month", "size").agg(F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"))


def partial_results(transactions: DataFrame) -> dict[str, DataFrame]:
    """What is stored of some sales. A total that is no finite amount counts as missing."""
    sales = transactions.select(
        "branch_name", "order_id", F.trunc("order_time", "month").alias("month"),
        F.col("total_price").try_cast("decimal(20,6)").alias("revenue"))
    sized = sales.select("branch_name", "month", _size(F.col("revenue")).alias("size"), F.lit(1).alias("sales"), "revenue")
    return {"amounts": _sum_amounts(sized), "orders": sales.groupBy("branch_name", "month").agg(
        F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"))}


def _grouped(parts: DataFrame) -> DataFrame:
    """``parts`` once for each level of the dashboard, with the group they belong to."""
    def group(level: str, branch: bool, month: bool) -> Column:
        return F.struct(
            F.lit(level).alias("level"), F.when(F.lit(branch), F.col("branch_name")).alias("branch_name"),
            F.when(F.lit(month), F.col("month")).alias("month"))
    levels = F.array(group("branch_month", True, True), group("branch", True, False),
                     group("month", False, True), group("all", False, False))
    return parts.withColumn("group", F.explode(levels))


class SalesSummary(CommittedTables):
    """The stored partial results under ``root``; the newest state counts."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, SUMMARY_SCHEMAS)

    def _state(self) -> dict[str, DataFrame]:
        return {name: self.read(name, after=self.version() - 1) for name in SUMMARY_SCHEMAS}

    def refresh(self, warehouse: Warehouse) -> None:
        """Take up the sales of the warehouse's versions that aren't covered yet.

        The new state and the version that it covers become visible together, so a
        refresh that stopped is simply run again and counts nothing twice.
        """
        covered, newest = self.version(), warehouse.version()
        if newest <= covered:
            return
        new = partial_results(warehouse.read("dw_transactions", after=covered).where(F.col("version") <= newest))
        state = self._state()
        self.add(f"version {newest}", {
            "amounts": _sum_amounts(state["amounts"].unionByName(new["amounts"])),
            "orders": state["orders"].unionByName(new["orders"]).groupBy("branch_name", "month").agg(
                F.hll_union_agg("orders").alias("orders")),
        }, version=newest)

    def figures(self) -> DataFrame:
        """Sales, revenue, average and median spend and distinct orders on every level."""
        state = self._state()
        sizes = _grouped(state["amounts"]).groupBy("group", "size").agg(
            F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"))
        # A group has at most some thousand sizes, so its windows stay small.
        group, priced = Window.partitionBy("group"), F.when(F.col("size").isNotNull(), F.col("sales"))
        reached = F.sum(priced).over(group.orderBy("size")) * 2 >= F.sum(priced).over(group)
        amounts = sizes.withColumn("priced", priced).withColumn("upper", F.when(reached, F.col("size"))).groupBy("group").agg(
            F.sum("sales").alias("sales"), F.sum("revenue").cast("double").alias("revenue"), F.sum("priced").alias("priced"),
            F.min_by(F.col("revenue").cast("double") / F.col("sales"), "upper").alias("median_spend"))
        orders = _grouped(state["orders"]).groupBy("group").agg(
            F.hll_sketch_estimate(F.hll_union_agg("orders")).cast("double").alias("orders"))
        same = amounts["group"].eqNullSafe(orders["group"])
        return amounts.join(orders, same).select(
            amounts["group.level"], amounts["group.branch_name"], amounts["group.month"], "sales",
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"), (F.col("revenue") / F.col("priced")).alias("avg_spend"),
            "orders", "median_spend")


def refresh_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Figures per café and month, per café, per month and overall, of a warehouse
    that was summed up once and then refreshed after the uploads were loaded."""
    folder = work_folder(spark, "sales_summary")
    warehouse, summary = open_warehouse(Tables(spark, base_dir), f"{folder}/warehouse"), SalesSummary(spark, f"{folder}/summary")
    summary.refresh(warehouse)
    run_direct_load(spark, base_dir, f"{folder}/warehouse", "uploads")
    summary.refresh(warehouse)
    return summary.figures()


# Exact figures (DuckDB); the job may differ from `orders` and `median_spend` by their error.
SALES_SUMMARY_EXACT_SQL = f"""
WITH loaded AS ({ORDERED_INCREMENTAL_LOAD_SQL}),
sales AS (
  SELECT branch_name, order_id, order_time, total_price::DOUBLE AS total_price FROM dw_transactions
  UNION ALL SELECT branch_name, order_id, order_time, total_price::DOUBLE FROM loaded),
s AS (SELECT *, date_trunc('month', order_time)::DATE AS month FROM sales)
SELECT CASE grouping(branch_name, month) WHEN 0 THEN 'branch_month' WHEN 1 THEN 'branch' WHEN 2 THEN 'month' ELSE 'all' END AS level,
       branch_name, month, count(*) AS sales, coalesce(sum(total_price::DECIMAL(20,6)), 0)::DOUBLE AS revenue,
       avg(total_price) AS avg_spend, count(DISTINCT order_id)::DOUBLE AS orders, quantile_disc(total_price, 0.5) AS median_spend
FROM s GROUP BY CUBE (branch_name, month)
"""
