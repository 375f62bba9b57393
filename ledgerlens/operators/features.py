"""Shared customer features: dated ledger windows, account position and cash flow.

Fact tables are reduced to account grain before they meet ``accounts`` and to
customer grain before they meet ``customers``: a partial (map-side) aggregate
absorbs hot accounts, and balances never multiply across joins.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    MONEY, array_contains_substring, as_date, iso_date, iso_text_between, money,
)

TRAILING, PRIOR = "trailing", "prior"


def window_bounds(as_of, days: int = 90, mode: str = TRAILING) -> tuple[_dt.date, _dt.date]:
    """Inclusive date bounds: ``as_of - days .. as_of``, or the prior 30 days ``-60 .. -30``."""
    end = as_date(as_of)
    if mode == PRIOR:
        return end - _dt.timedelta(days=60), end - _dt.timedelta(days=30)
    return end - _dt.timedelta(days=days), end


def dated_entries(ledger: DataFrame, as_of, days: int = 90, mode: str = TRAILING) -> DataFrame:
    """Ledger rows whose ISO date lies in the window, with ``entry_date`` parsed.

    Rows with a NULL or unreadable date are dropped. The text pre-filter reaches
    the Parquet scan as a pushed filter.
    """
    lo, hi = window_bounds(as_of, days, mode)
    return (ledger.where(iso_text_between("date", lo, hi))
            .withColumn("entry_date", iso_date("date"))
            .where(F.col("entry_date").between(F.lit(lo), F.lit(hi))))


def owners(accounts: DataFrame) -> DataFrame:
    """account_id -> customer_id for accounts that have an owner."""
    return accounts.select("account_id", "customer_id").where(F.col("customer_id").isNotNull())


def customer_transactions(ledger: DataFrame, accounts: DataFrame, as_of, days: int = 90,
                          mode: str = TRAILING) -> DataFrame:
    """Each ledger entry in the window with its owning customer.

    Entries of unknown or ownerless accounts are dropped; repeated identical
    entries stay repeated; NULL category reads as ``Other``.
    """
    entries = dated_entries(ledger, as_of, days, mode)
    return (entries.join(owners(accounts), "account_id")
            .select("customer_id", "account_id", "entry_date", "description",
                    money("amount").alias("amount"),
                    F.coalesce(F.col("category"), F.lit("Other")).alias("category")))


def prepare_ledger(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every ledger entry, typed and with its owner, and why the customer reports can't use it.

    ``refusal`` is ``no_date``, ``bad_date`` (no real date written YYYY-MM-DD), ``unknown_account``,
    ``no_customer`` or null for a usable entry. Identical entries are separate postings; text is
    kept to the character. The usable entries of a window are those of ``customer_transactions``.
    """
    known = accounts.select("account_id", "customer_id", F.lit(True).alias("known"))
    refusal = (F.when(F.col("date").isNull(), "no_date").when(F.col("entry_date").isNull(), "bad_date")
               .when(F.col("known").isNull(), "unknown_account").when(F.col("customer_id").isNull(), "no_customer"))
    return (ledger.withColumn("entry_date", iso_date("date")).join(known, "account_id", "left")
            .select("account_id", "customer_id", "date", "entry_date", "description", money("amount").alias("amount"), "type",
                    "category", refusal.alias("refusal")))


def account_rollup(accounts: DataFrame) -> DataFrame:
    """Per customer that owns accounts: count, assets, debt, accessible savings, holdings."""
    bal = money("balance")
    ptype = F.lower(F.col("product_type"))
    accessible = ptype.contains("savings") | ptype.contains("current") | ptype.contains("isa")
    return (accounts.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_accounts"),
                 F.sum(F.when(bal > 0, bal)).alias("total_assets"),
                 F.sum(F.when(bal < 0, -bal)).alias("total_debt"),
                 F.sum(F.when((bal > 0) & accessible, bal)).alias("accessible_savings"),
                 F.array_sort(F.collect_set(F.trim(ptype))).alias("holdings")))


def position_columns() -> list[Column]:
    """Finalise an outer-joined ``account_rollup``: zeros, empty holdings, flags."""
    holdings = F.coalesce(F.col("holdings"), F.array().cast("array<string>"))
    return [F.coalesce(F.col("n_accounts"), F.lit(0)).cast("bigint").alias("n_accounts"),
            F.coalesce(F.col("total_assets"), F.lit(0)).cast(MONEY).alias("total_assets"),
            F.coalesce(F.col("total_debt"), F.lit(0)).cast(MONEY).alias("total_debt"),
            F.coalesce(F.col("accessible_savings"), F.lit(0)).cast(MONEY).alias("accessible_savings"),
            holdings.alias("holdings"),
            array_contains_substring(holdings, "mortgage").alias("has_mortgage"),
            array_contains_substring(holdings, "current").alias("has_current")]


def account_position(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per customer: assets, debt, accessible savings, holdings and flags."""
    return (customers.select("customer_id").join(account_rollup(accounts), "customer_id", "left")
            .select("customer_id", *position_columns()))


def cashflow_sums(ledger: DataFrame, accounts: DataFrame, as_of, days: int = 90) -> DataFrame:
    """One row per customer with entries in the window: signed sums and flags.

    Columns: income, expenses, savings (credits in ``Savings``), debt_payments
    (``Housing`` debits mentioning mortgage), childcare_any (any dated entry
    whose category contains childcare, whatever its amount), n_entries.
    """
    amt = money("amount")
    childcare = F.coalesce(F.lower(F.col("category")).contains("childcare"), F.lit(False))
    mortgage = F.coalesce(F.lower(F.col("description")).contains("mortgage"), F.lit(False))
    per_account = (dated_entries(ledger, as_of, days)
                   .groupBy("account_id")
                   .agg(F.sum(F.when(amt > 0, amt)).alias("income"),
                        F.sum(F.when(amt < 0, -amt)).alias("expenses"),
                        F.sum(F.when((amt > 0) & (F.col("category") == "Savings"), amt)).alias("savings"),
                        F.sum(F.when((amt < 0) & (F.col("category") == "Housing") & mortgage, -amt)
                              ).alias("debt_payments"),
                        F.bool_or(childcare).alias("childcare_any"),
                        F.count(F.lit(1)).alias("n_entries")))
    return (per_account.join(owners(accounts), "account_id")
            .groupBy("customer_id")
            .agg(*[F.sum(c).alias(c) for c in ("income", "expenses", "savings", "debt_payments")],
                 F.bool_or("childcare_any").alias("childcare_any"),
                 F.sum("n_entries").alias("n_entries")))


def customer_features(customers: DataFrame, accounts: DataFrame, ledger: DataFrame,
                      as_of, days: int = 90) -> DataFrame:
    """The shared customer-grain aggregate: one row per customers row.

    Demographics, account position and 90-day cash flow (zeros and FALSE for a
    customer with no accounts or entries). Profile, wellbeing, recommendation
    and review jobs all derive from this one frame.
    """
    flows = cashflow_sums(ledger, accounts, as_of, days)
    z = F.lit(0)
    return (customers.select("customer_id", "name", "age", "income_band")
            .join(account_rollup(accounts), "customer_id", "left")
            .join(flows, "customer_id", "left")
            .select("customer_id", "name", "age", "income_band", *position_columns(),
                    F.coalesce(F.col("income"), z).cast(MONEY).alias("income_90d"),
                    F.coalesce(F.col("expenses"), z).cast(MONEY).alias("expenses_90d"),
                    F.coalesce(F.col("savings"), z).cast(MONEY).alias("savings_90d"),
                    F.coalesce(F.col("debt_payments"), z).cast(MONEY).alias("debt_payments_90d"),
                    F.coalesce(F.col("childcare_any"), F.lit(False)).alias("has_childcare")))


def monthly_cashflow_from(features: DataFrame) -> DataFrame:
    third = F.lit(3.0)
    return features.select(
        "customer_id", "income_90d", "expenses_90d", "savings_90d", "debt_payments_90d",
        (F.col("income_90d").cast("double") / third).alias("monthly_income"),
        (F.col("expenses_90d").cast("double") / third).alias("monthly_expenses"),
        (F.col("savings_90d").cast("double") / third).alias("monthly_savings"),
        (F.col("debt_payments_90d").cast("double") / third).alias("monthly_debt_payments"),
        savings_rate().alias("savings_rate"), "has_childcare")


def savings_rate() -> Column:
    """Savings share of income as a double; 0 without income."""
    return F.when(F.col("income_90d") > 0,
                  F.col("savings_90d").cast("double") / F.col("income_90d").cast("double")
                  ).otherwise(F.lit(0.0))


def monthly_cashflow(customers: DataFrame, accounts: DataFrame, ledger: DataFrame,
                     as_of) -> DataFrame:
    """Per customer: 90-day income, expenses, savings, mortgage payments and their thirds."""
    return monthly_cashflow_from(customer_features(customers, accounts, ledger, as_of))

