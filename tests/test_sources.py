"""NDJSON loads and reloads, and the read-only SQL guard."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import AnalysisException

from ledgerlens.sources import ndjson
from ledgerlens.sources import sql as adhoc
from ledgerlens.plans import sources
from tests.conftest import data_dir


def _write_lines(folder, name, lines):
    path = os.path.join(folder, f"{name}.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


@pytest.mark.parametrize("sql,reason", [
    ("SELECT 1", None),
    ("  with t as (select 1 as x) select x from t;", None),
    ("select 'drop table x' as s", None),
    ("select 1 -- ; drop table x", None),
    ("SELECT 1; DROP TABLE t", "multiple_statements"),
    ("-- note\nDELETE FROM t", "not_a_query"),
    ("UPDATE t SET a = 1", "not_a_query"),
    ("WITH t AS (SELECT 1) INSERT INTO u SELECT * FROM t", "write_keyword"),
    ("/* hidden */ drop table t", "not_a_query"),
    ("", "empty"),
    (None, "empty"),
])
def test_guard(spark, sql, reason):
    assert adhoc.guard_reason(sql) == reason
    col = spark.createDataFrame([(sql,)], "s string").select(adhoc.guard_reason_column("s").alias("r"))
    assert col.collect()[0]["r"] == reason


def test_run_sql_resolves_placeholders_and_refuses_writes(spark, tiny):
    df = sources.run_sql(spark, tiny, "SELECT COUNT(*) AS n FROM {dataset}.transactions")
    assert df.collect()[0]["n"] > 0
    shop = sources.sales_query(spark, tiny, "SELECT COUNT(*) AS n FROM {ecommerce_dataset}.orders")
    assert shop.collect()[0]["n"] > 0
    with pytest.raises(adhoc.RefusedStatement):
        sources.run_sql(spark, tiny, "SELECT 1; DROP TABLE customers")


def test_ndjson_keeps_text_and_fails_on_bad_lines(spark):
    # All records in these files are made up for the test.
    folder = tempfile.mkdtemp(prefix="ndjson-test-")
    good = _write_lines(folder, "good", [
        json.dumps({"account_id": "A1", "description": "  Café  ", "amount": -1.5, "date": "31/12/2024",
                    "extra": 1}),
        json.dumps({"account_id": "A1", "description": "  Café  ", "amount": -1.5, "date": "31/12/2024"}),
        json.dumps({"account_id": "A2"})])
    got = [r.asDict() for r in ndjson.read_ndjson(spark, good, "ledger_entries").collect()]
    assert len(got) == 3 and got[0]["description"] == "  Café  " and got[0]["date"] == "31/12/2024"
    assert got[2]["amount"] is None
    bad = _write_lines(folder, "bad", [json.dumps({"account_id": "A1", "amount": "lots"})])
    array = _write_lines(folder, "array", ['[{"account_id": "A1"}, {"account_id": "A2"}]'])
    not_a_number = _write_lines(folder, "nan", ['{"account_id": "A1", "amount": "NaN"}'])
    for path in (bad, array, not_a_number, _write_lines(folder, "null", ["null"])):
        rows = ndjson.read_ndjson(spark, path, "ledger_entries")
        for use in (rows.collect, rows.count, rows.select("account_id").collect):
            with pytest.raises(PySparkException, match="bad ledger_entries record"):
                use()


def test_bank_reload_is_idempotent_and_bad_file_keeps_tables(spark, tiny):
    folder = tempfile.mkdtemp(prefix="bank-reload-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS reload_test LOCATION '{folder}/db'")
    from ledgerlens.sources.tables import Tables
    t = Tables(spark, tiny)
    paths = {}
    for name in ("customers", "accounts", "budgets"):
        getattr(t, name).write.json(f"{folder}/{name}.json")
        paths[name] = f"{folder}/{name}.json"
    paths["ledger_entries"] = f"{folder}/missing.json"
    first = {r["table_name"]: (r["rows_loaded"], r["status"])
             for r in ndjson.load_bank_dataset(spark, paths, "reload_test").collect()}
    second = {r["table_name"]: (r["rows_loaded"], r["status"])
              for r in ndjson.load_bank_dataset(spark, paths, "reload_test").collect()}
    assert first == second
    assert first["ledger_entries"] == (None, "skipped") and first["customers"][1] == "loaded"
    assert spark.table("reload_test.customers").count() == t.customers.count()
    before = spark.table("reload_test.accounts").count()
    bad = dict(paths, accounts=_write_lines(folder, "bad_accounts", ['{"account_id": "A", "balance": "x"}']))
    with pytest.raises(Exception):
        ndjson.load_bank_dataset(spark, bad, "reload_test")
    assert spark.table("reload_test.accounts").count() == before


def test_shop_load_rejects_missing_fields_before_writing(spark):
    # Users and products made up for the test.
    folder = tempfile.mkdtemp(prefix="shop-load-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS shop_test LOCATION '{folder}/db'")
    users = _write_lines(folder, "users", [
        json.dumps({"user_id": "U1", "name": "N", "email": "a@b.example", "signup_date": "2024-01-01"})])
    ok = ndjson.load_shop_dataset(spark, "shop_test", files={"shop_users": users},
                                  rows={"shop_products": [{"product_id": "P1", "name": "Lamp", "category": "Home",
                                                           "price": 9.5, "stock": 3}]})
    assert {r["table_name"]: r["rows_loaded"] for r in ok.collect()} == {"shop_users": 1, "shop_products": 1}
    broken = _write_lines(folder, "users_bad", [
        json.dumps({"user_id": "U2", "name": "N", "signup_date": "2024-01-01"}),
        json.dumps({"user_id": "U3", "name": "N", "email": "c@d.example", "signup_date": "not a date"}),
        json.dumps({"user_id": "U4", "name": "N", "email": "e@f.example", "signup_date": "2024-01-02"})])
    with pytest.raises(ndjson.LoadError) as err:
        ndjson.load_shop_dataset(spark, "shop_test", files={"shop_users": broken})
    assert err.value.report == [("shop_users", 3, 2)]
    assert spark.table("shop_test.shop_users").count() == 1
    with pytest.raises(ValueError):
        ndjson.load_shop_dataset(spark, "shop_test", files={"shop_users": users}, rows={"shop_users": []})


def test_shop_load_takes_inline_dates_as_text(spark):
    # Users made up for the test.
    folder = tempfile.mkdtemp(prefix="shop-inline-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS shop_inline LOCATION '{folder}/db'")
    user = {"user_id": "U1", "name": "N", "email": "a@b.example", "signup_date": "2023-01-15"}
    dated = dict(user, user_id="U2", signup_date=date(2023, 1, 16))
    ndjson.load_shop_dataset(spark, "shop_inline", rows={"shop_users": [user, dated]})
    assert {r["signup_date"] for r in spark.table("shop_inline.shop_users").collect()} == {date(2023, 1, 15), date(2023, 1, 16)}
    with pytest.raises(ndjson.LoadError) as err:
        ndjson.load_shop_dataset(spark, "shop_inline", rows={"shop_users": [user, dict(user, signup_date="soon")]})
    assert err.value.report == [("shop_users", 2, 1)]


def test_guard_audit_counts_every_sql_call(spark):
    folder = data_dir("sf0.01")
    audit = sources.sql_guard_audit(spark, folder)
    refused = {r["refusal"] for r in audit.where("NOT accepted").collect()}
    assert {"multiple_statements", "not_a_query"} <= refused
    assert audit.where("accepted AND NOT prefix_rule_accepts").count() == 0


def test_manifest_resolves_variables_and_loads_inline_rows(spark):
    folder = tempfile.mkdtemp(prefix="manifest-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS shop_manifest LOCATION '{folder}/db'")
    users = _write_lines(folder, "users", [
        json.dumps({"user_id": "U1", "name": "N", "email": "a@b.example", "signup_date": "2024-01-01"})])
    manifest = {"dataset": "${SHOP_DB}",
                "tables": {"shop_users": {"file": "${DATA}/users.json"},
                           "shop_products": {"rows": [{"product_id": "P1", "name": "Lamp", "category": "Home",
                                                       "price": 9.5, "stock": 3}]}}}
    report = ndjson.load_manifest(spark, manifest, {"SHOP_DB": "shop_manifest", "DATA": folder})
    assert {r["table_name"]: r["rows_loaded"] for r in report.collect()} == {"shop_users": 1, "shop_products": 1}
    assert users.endswith("users.json")
    with pytest.raises(KeyError):
        ndjson.load_manifest(spark, manifest, {"DATA": folder})


def test_run_sql_accepts_only_queries(spark):
    assert adhoc.run_sql(spark, "SELECT 1 AS load").first()[0] == 1
    hidden = r"WITH t AS (SELECT r'\' AS a) INSERT INTO victim SELECT a FROM t --'"
    for refused in (hidden, "SELECT reflect('java.lang.Math', 'abs', -1)", "DROP TABLE victim", "", "SELECT 1; SELECT 2"):
        with pytest.raises(adhoc.RefusedStatement):
            adhoc.run_sql(spark, refused)
    assert adhoc.guard_reason(hidden) is not None


def test_guard_reads_very_long_literals(spark):
    long = spark.range(1).selectExpr("concat(\"SELECT '\", repeat('x', 1000000), \"' AS a\") AS s")
    assert long.select(adhoc.guard_reason_column("s").alias("r")).first()["r"] is None


@pytest.mark.parametrize(("sql", "runs"), [
    ("SELECT 'a reflect b'", True),
    ("SELECT IDENTIFIER('ref' || 'lect')('java.util.UUID', 'randomUUID')", False),
    ("SELECT (SELECT java_method('java.util.UUID', 'randomUUID'))", False),
    ("WITH t AS (SELECT try_reflect('java.util.UUID', 'randomUUID')) SELECT 1 FROM t", False),
    ("SELECT id FROM range(3) WHERE id IN (SELECT length(reflect('java.util.UUID', 'randomUUID')))", False),
])
def test_java_code_is_refused_under_any_name(spark, sql, runs):
    if runs:
        assert adhoc.run_sql(spark, sql).count() == 1
    else:
        with pytest.raises(adhoc.RefusedStatement):
            adhoc.run_sql(spark, sql)
