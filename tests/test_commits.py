"""Loads that become visible as a whole, and the versions they leave."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tillflow.plans import incremental, jobs
from tillflow.sources.tables import Tables
from tillflow.sources.warehouse import TARGET_TABLE, Warehouse


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _copy(spark, base, folder, uploads):
    """The tables of ``base`` with only some uploads."""
    t = Tables(spark, base)
    for name in ("till_rows", *TARGET_TABLE.values()):
        getattr(t, name).write.parquet(f"{folder}/{name}.parquet")
    uploads.write.parquet(f"{folder}/uploads.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def history(spark, tiny_dir):
    return [tuple(r) for r in jobs.commit_loads(spark, tiny_dir).orderBy("version").collect()]


def test_versions_add_up_what_each_upload_appends(spark, tiny_dir, history):
    t = Tables(spark, tiny_dir)
    added: dict = {}
    for r in incremental.direct_load_uploads(spark, tiny_dir).collect():
        added.setdefault(r.upload_id, {})[r.target] = r.appended
    sizes = {target: getattr(t, table).count() for target, table in TARGET_TABLE.items()}
    order = [None] + [r.upload_id for r in t.uploads.orderBy("uploaded_at", "upload_id").collect()]
    assert [(r[0], r[1]) for r in history] == list(enumerate(order))
    for _, upload, products, basket, transactions, _ in history:
        for target in sizes:
            sizes[target] += added[upload][target] if upload is not None else 0
        assert (products, basket, transactions) == tuple(sizes.values())
    new = incremental.ordered_incremental_load(spark, tiny_dir).agg(F.sum("total_price")).first()[0]
    assert history[-1][-1] == pytest.approx(history[0][-1] + float(new))
    assert history[0][-1] == pytest.approx(t.dw_transactions.agg(F.sum("total_price")).first()[0])


def test_loads_in_parts_after_a_stop_and_with_other_base_tables(spark, tiny_dir, tmp_path, history, monkeypatch):
    uploads, root = Tables(spark, tiny_dir).uploads, str(tmp_path / "warehouse")
    first = _copy(spark, tiny_dir, tmp_path / "first", uploads.orderBy("uploaded_at", "upload_id").limit(len(history) // 2))
    jobs.run_direct_load(spark, first, root, "first")
    warehouse = Warehouse(spark, root)
    done = _rows(warehouse.history())
    assert done == _rows(spark.createDataFrame(history[:len(done)], warehouse.history().schema))

    # The second load stops between two tables: readers notice nothing of it.
    write = Warehouse._write

    def stop(self, rows, name, attempt):
        if name == "dw_transactions":
            raise OSError("lost")
        write(self, rows, name, attempt)
    monkeypatch.setattr(Warehouse, "_write", stop)
    with pytest.raises(OSError):
        jobs.run_direct_load(spark, tiny_dir, root, "second")
    assert _rows(warehouse.history()) == done
    monkeypatch.undo()
    jobs.run_direct_load(spark, tiny_dir, root, "second")
    assert [tuple(r) for r in warehouse.history().orderBy("version").collect()] == history
    assert warehouse.table("dw_basket", version=0).count() == history[0][3]


def test_a_warehouse_is_seeded_once(spark, tmp_path):
    schema = "product_id string, product_name string, product_price double"
    held = spark.createDataFrame([("1", "Tea", 2.0), ("2", "Cake", 3.0)], schema)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.seed({"dw_products": held})
    warehouse.seed({"dw_products": spark.createDataFrame([("3", "Scone", 2.5)] * 3, schema)})
    assert _rows(warehouse.table("dw_products")) == [("1", "Tea", 2.0), ("2", "Cake", 3.0)]
