"""Datasets deployed from manifests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerlens.sources import published
from ledgerlens.sources.manifests import deploy_datasets
from ledgerlens.sources.ndjson import LoadError

CUSTOMERS = [{"name": "customer_id", "type": "STRING", "mode": "REQUIRED"}, {"name": "age", "type": "INTEGER"}, {"name": "joined", "type": "DATE"},
             {"name": "balance", "type": "FLOAT"}, {"name": "active", "type": "BOOLEAN"}, {"name": "seen", "type": "TIMESTAMP"}]
ROW = {"customer_id": "C1", "age": 40, "joined": "2024-02-29", "balance": 3, "active": True, "seen": "2024-05-01T10:00:00Z"}


@pytest.fixture
def place(tmp_path, spark):
    """A folder for manifests, one for tables, and a database name of its own."""
    (tmp_path / "in").mkdir()
    name = f"deploy_{tmp_path.name}".lower().replace("-", "_")
    yield tmp_path, name
    spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")


def rows(spark, table):
    return sorted(map(tuple, spark.table(table).collect()), key=str)


def deploy(spark, place, tables, **options):
    return {r.table_name: (r.status, r.rows_loaded) for r in deploy_datasets(
        spark, [{"dataset": "${DB}", "tables": tables}], str(place[0] / "store"), {"DB": place[1]}, **options).collect()}


def test_folder_of_manifests(spark, place):
    folder, name = place
    (folder / "in" / "c.json").write_text("\n".join([json.dumps(ROW), "", json.dumps(ROW), json.dumps({"customer_id": "C2", "extra": 1})]))
    (folder / "in" / "a.yaml").write_text(
        "dataset: ${DB}\ntables:\n  - name: shops\n    schema: [{name: id, type: STRING}, {name: opened, type: DATE}]\n"
        "    seed_data: [{id: S1, opened: 2023-01-15}, {id: S2, opened: '2023-01-16'}]\n  - {name: empty, schema: [{name: id, type: STRING}]}\n")
    listed = {"dataset": "${DB}", "tables": [{"name": "customers", "schema": CUSTOMERS, "seed_file": "in/c.json"},
                                             {"name": "gone", "schema": CUSTOMERS, "seed_file": "in/none.json"}]}
    (folder / "manifests").mkdir()
    (folder / "in" / "a.yaml").rename(folder / "manifests" / "a.yaml")
    (folder / "manifests" / "b.json").write_text(json.dumps(listed))
    for _ in range(2):
        report = deploy_datasets(spark, str(folder / "manifests"), str(folder / "store"), {"DB": name}, seeds=str(folder)).collect()
        assert [tuple(r) for r in report] == [(name, "shops", "loaded", 2), (name, "empty", "no_seed", None),
                                              (name, "customers", "loaded", 3), (name, "gone", "skipped", None)]
        assert rows(spark, f"{name}.shops") == [("S1", dt.date(2023, 1, 15)), ("S2", dt.date(2023, 1, 16))]
        first = ("C1", 40, dt.date(2024, 2, 29), 3.0, True)
        assert [r[:5] for r in rows(spark, f"{name}.customers")] == [first, first, ("C2", None, None, None, None)]
        assert spark.table(f"{name}.gone").count() == spark.table(f"{name}.empty").count() == 0


@pytest.mark.parametrize("bad", [{"customer_id": None}, {"age": "x"}, {"age": 1.5}, {"joined": "2024-02-30"}, {"active": "maybe"}])
def test_bad_seed_changes_no_table(spark, place, bad):
    good = {"name": "good", "schema": CUSTOMERS, "seed_data": [ROW]}
    assert deploy(spark, place, [good]) == {"good": ("loaded", 1)}
    with pytest.raises(LoadError):
        deploy(spark, place, [good | {"seed_data": [ROW, ROW]}, {"name": "other", "schema": CUSTOMERS, "seed_data": [ROW, ROW | bad]}])
    assert spark.table(f"{place[1]}.good").count() == 1 and not spark.catalog.tableExists(f"{place[1]}.other")


def test_refused_manifests(spark, place):
    table = {"name": "t", "schema": CUSTOMERS}
    for tables in ([table | {"seed_data": [], "seed_file": "x"}], [table, table], [{"name": "t", "schema": [{"name": "a", "type": "BLOB"}]}]):
        with pytest.raises(LoadError):
            deploy(spark, place, tables)
    with pytest.raises(LoadError):
        deploy_datasets(spark, [{"dataset": "${UNSET}", "tables": [table]}], str(place[0]), {})
    deploy(spark, place, [table | {"seed_data": [ROW]}])
    assert deploy(spark, place, [table]) == {"t": ("no_seed", None)} and spark.table(f"{place[1]}.t").count() == 1
    with pytest.raises(LoadError):
        deploy(spark, place, [{"name": "t", "schema": CUSTOMERS[:2], "seed_data": [ROW]}])


def test_failed_publication_is_undone(spark, place):
    deploy(spark, place, [{"name": n, "schema": CUSTOMERS, "seed_data": [ROW]} for n in ("a", "b")])
    before = published.location(spark, f"{place[1]}.a")
    with pytest.raises(Exception):
        published.publish(spark, {f"{place[1]}.a": str(place[0] / "new"), f"{place[1]}.missing": str(place[0] / "nothing")})
    assert published.location(spark, f"{place[1]}.a") == before and spark.table(f"{place[1]}.a").count() == 1


def test_table_replaced_from_itself(spark, place):
    deploy(spark, place, [{"name": "a", "schema": CUSTOMERS, "seed_data": [ROW]}])
    table = f"{place[1]}.a"
    assert published.replace_table(spark, table, spark.table(table).unionByName(spark.table(table)), str(place[0])).count() == 2
