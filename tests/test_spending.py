"""Categoriser, spending windows, month-on-month and anomaly rules."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlens.functions.rules import CATEGORY_KEYWORDS
from ledgerlens.plans import bank
from tests.conftest import data_dir
from tests.helpers import account, entry, table

AS_OF = "2024-12-31"


def first_match(text):
    if text is None:
        return "Other"
    low = text.lower()
    for kw, cat in CATEGORY_KEYWORDS:
        if kw in low:
            return cat
    return "Other"


def test_categoriser_matches_first_match_on_whole_ledger(spark):
    folder = data_dir("sf0.01")
    got = bank.categorise_transactions(spark, folder).select("description", "rule_category").collect()
    assert len(got) == pq.ParquetFile(f"{folder}/ledger_entries.parquet").metadata.num_rows
    for r in got:
        assert r["rule_category"] == first_match(r["description"]), r


def _ledger(spark, entries):
    acc = table(spark, "accounts", [account("A1", "C1", "Current Account", 100.0),
                                    account("A2", None, "Current Account", 5.0)])
    return table(spark, "ledger_entries", entries), acc
