"""An incremental refresh leaves the same warehouse as a full build; all request bodies are made up."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from tourbillon.plans import refresh_job, shop_job, warehouse_job
from tourbillon.session import prepare
from tourbillon.sources import schemas, tables


def fact_files(root: str) -> dict[str, set[str]]:
    """Data files of each fact table by year."""
    found: dict[str, set[str]] = {}
    for name in tables.PARTITION_COLUMNS:
        for path in Path(tables.table_path(root, name)).glob("year=*/*.parquet"):
            found.setdefault(f"{name}/{path.parent.name}", set()).add(path.name)
    return found


def test_refresh_writes_changed_years_and_equals_a_full_build(spark, small_root, scratch):
    stored = tables.read_raw(prepare(spark), small_root)
    intake_root, out = f"{scratch}/intake", f"{scratch}/warehouse"
    first = refresh_job.refresh_warehouse(spark, stored, intake_root, out).collect()
    assert all(r.rewritten for r in first)
    built = fact_files(out)

    product = stored["products"].where("stock > 20 and price_chf > 0").first()
    line = f'{{"product_id": {product["id"]}, "quantity": 1, "unit_price": {product["price_chf"]}}}'
    order = f'{{"customer_name": "N", "customer_email": "new@example.org", "items": [{line}]}}'
    events = [(1, dt.datetime(2022, 5, 1), '{"event_type": "page_view"}')]
    logs = [spark.createDataFrame(rows, schemas.REQUESTS) for rows in (events, [(1, dt.datetime(2025, 1, 2), order)])]
    shop = shop_job.take_in(spark, stored, *logs, intake_root)
    found = refresh_job.refresh_warehouse(spark, stored, intake_root, out).collect()
    changed = {("fact_orders", 2025), ("fact_order_items", 2025), ("fact_events", 2022), ("fact_events", 2025)}
    assert {(r.table_name, r.year) for r in found if r.rewritten} == changed

    now = fact_files(out)
    assert {key for key in now if now[key] != built.get(key)} == {f"{name}/year={year}" for name, year in changed}
    full = warehouse_job.write_warehouse(spark, shop, f"{scratch}/full")
    for name, wanted in full.items():
        got = spark.read.schema(wanted.schema).parquet(tables.table_path(out, name))
        assert got.exceptAll(wanted).isEmpty() and wanted.exceptAll(got).isEmpty(), name

    again = refresh_job.refresh_warehouse(spark, stored, intake_root, out).collect()
    assert not any(r.rewritten for r in again) and fact_files(out) == now
    assert sorted(r[:3] for r in again if r.year) == sorted(r[:3] for r in found if r.year)


def test_new_rows_are_appended_once_and_equal_a_full_build(spark, small_root, scratch):
    raw, out = tables.read_raw(prepare(spark), small_root), f"{scratch}/warehouse"
    late = {"shop_orders": "id % 90 = 7", "order_items": "order_id % 90 = 7", "web_events": "id % 500 = 3"}
    warehouse_job.write_warehouse(spark, raw | {name: raw[name].where(f"NOT ({rule})") for name, rule in late.items()}, out)
    before, new = fact_files(out), {name: raw[name].where(rule) for name, rule in late.items()}
    found = refresh_job.bring_in(spark, new, raw["products"], raw["customers"], out).collect()
    now = fact_files(out)
    assert all(files <= now[key] for key, files in before.items())
    grown = {key for key in now if now[key] != before.get(key)}
    year = lambda r: "__HIVE_DEFAULT_PARTITION__" if r.year is None else r.year
    assert {f"{r.table_name}/year={year(r)}" for r in found if r.rewritten} == grown
    assert sum(r.added_rows for r in found if r.table_name == "fact_orders") == new["shop_orders"].count() > 0
    for name, wanted in warehouse_job.write_warehouse(spark, raw, f"{scratch}/full").items():
        got = spark.read.schema(wanted.schema).parquet(tables.table_path(out, name))
        assert got.exceptAll(wanted).isEmpty() and wanted.exceptAll(got).isEmpty(), name
    again = refresh_job.bring_in(spark, new, raw["products"], raw["customers"], out).collect()
    assert not any(r.added_rows or r.rewritten for r in again) and fact_files(out) == now
