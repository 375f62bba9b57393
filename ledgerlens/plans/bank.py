"""Bank jobs that read a folder of stored tables and return the result DataFrame.

Each function takes ``(spark, folder)`` plus optional parameters, loads only the
tables it needs (with their declared schemas) and composes the operators.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import DEFAULT_AS_OF
from ledgerlens.operators import customers as cu
from ledgerlens.operators import features as fe
from ledgerlens.operators import life_events as le
from ledgerlens.operators import profile as pf
from ledgerlens.operators import recommend as rc
from ledgerlens.operators import shop as sh
from ledgerlens.operators import spending as sp
from ledgerlens.operators import wellbeing as wb
from ledgerlens.operators.features import PRIOR, TRAILING
from ledgerlens.session import checkpoint_root, setting
from ledgerlens.sources.tables import Tables


def _features(t: Tables, as_of) -> DataFrame:
    return fe.customer_features(t.customers, t.accounts, t.ledger_entries, as_of)


# --- shared features -------------------------------------------------------

def customer_transactions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 90,
                          mode: str = TRAILING) -> DataFrame:
    t = Tables(spark, folder)
    return fe.customer_transactions(t.ledger_entries, t.accounts, as_of, days, mode)


def prior_transactions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customer_transactions(spark, folder, as_of, 30, PRIOR)


def account_position(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fe.account_position(t.customers, t.accounts)


def monthly_cashflow(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return fe.monthly_cashflow(t.customers, t.accounts, t.ledger_entries, as_of)


# --- profile ---------------------------------------------------------------

def life_stage(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.life_stage(_features(Tables(spark, folder), as_of))


def risk_appetite(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.risk_appetite(_features(Tables(spark, folder), as_of))


def product_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    position = fe.account_position(t.customers, t.accounts)
    return pf.product_gaps(position.join(t.customers.select("customer_id", "age"), "customer_id"))


def premier_eligibility(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.premier_eligibility(_features(Tables(spark, folder), as_of))


def customer_profile(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pf.customer_profile(_features(Tables(spark, folder), as_of))


# --- wellbeing -------------------------------------------------------------

def emergency_fund_score(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return wb.emergency_fund_score(_features(Tables(spark, folder), as_of))


def savings_rate_score(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return wb.savings_rate_score(_features(Tables(spark, folder), as_of))


def debt_score(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return wb.debt_score(_features(Tables(spark, folder), as_of))


def budget_variance(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return wb.budget_variance(t.budgets, t.accounts, t.ledger_entries, as_of)


def budget_score(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return wb.budget_score(t.customers, wb.budget_variance(t.budgets, t.accounts, t.ledger_entries, as_of))


def isa_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return wb.isa_utilisation(t.customers, t.accounts)


def pillars(t: Tables, as_of) -> DataFrame:
    budget = wb.budget_score(t.customers, wb.budget_variance(t.budgets, t.accounts, t.ledger_entries, as_of))
    return wb.pillar_points(_features(t, as_of), budget)


def wellbeing_score(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return wb.wellbeing_score(pillars(Tables(spark, folder), as_of))


def wellbeing_actions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return wb.wellbeing_actions(pillars(Tables(spark, folder), as_of))


# --- spending --------------------------------------------------------------

def categorise_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return sp.categorise_transactions(Tables(spark, folder).ledger_entries)


def bank_spending_summary(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return sp.bank_spending_summary(Tables(spark, folder).ledger_entries, as_of)


def bank_top_categories(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return sp.bank_top_categories(Tables(spark, folder).ledger_entries, as_of)


def customer_spending_summary(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return sp.customer_spending_summary(t.ledger_entries, t.accounts, as_of)


def customer_top_categories(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return sp.customer_top_categories(t.ledger_entries, t.accounts, as_of)


def month_on_month(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return sp.month_on_month(t.ledger_entries, t.accounts, as_of)


def spending_anomalies(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return sp.spending_anomalies(t.ledger_entries, t.accounts, as_of)


def recent_expenses(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return sp.recent_expenses(t.ledger_entries, t.accounts, as_of)


def spending_habits_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return sp.spending_habits_report(t.ledger_entries, t.shop_orders, t.shop_products, as_of,
                                     sh.shop_revenue_by_category)


def spending_habits_for_user(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer: the 30-day summary, top categories, month-on-month, anomalies and
    recent expenses, each nested as an array (all bounded per customer)."""
    t = Tables(spark, folder)
    led, acc = t.ledger_entries, t.accounts
    summary = sp.customer_spending_summary(led, acc, as_of)

    def nest(df: DataFrame, name: str) -> DataFrame:
        cols = [c for c in df.columns if c != "customer_id"]
        return (df.groupBy("customer_id")
                .agg(F.array_sort(F.collect_list(F.struct(*cols))).alias(name))
                .select("customer_id", name))

    top = nest(sp.customer_top_categories(led, acc, as_of), "top_categories")
    mom = nest(sp.month_on_month(led, acc, as_of).select(
        "customer_id", "category", "current_spend", "prior_spend", "change_pct", "trend"), "month_on_month")
    anomalies = nest(sp.spending_anomalies(led, acc, as_of), "anomalies")
    recent = nest(sp.recent_expenses(led, acc, as_of), "recent_expenses")
    return (summary.join(top, "customer_id", "left").join(mom, "customer_id", "left")
            .join(anomalies, "customer_id", "left").join(recent, "customer_id", "left"))


# --- life events -------------------------------------------------------------

def _entries_90d(t: Tables, as_of) -> DataFrame:
    return fe.customer_transactions(t.ledger_entries, t.accounts, as_of, 90)


def event_house_purchase(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return le.event_house_purchase(le.event_signals(_entries_90d(Tables(spark, folder), as_of)))


def event_childcare(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return le.event_childcare(le.event_signals(_entries_90d(Tables(spark, folder), as_of)))


def event_school(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return le.event_school(le.event_signals(_entries_90d(Tables(spark, folder), as_of)))


def event_windfall(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return le.event_windfall(le.event_signals(_entries_90d(Tables(spark, folder), as_of)))


def event_large_credit(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    entries = _entries_90d(Tables(spark, folder), as_of)
    return le.event_large_credit(le.large_credits(entries, le.event_signals(entries)))


def event_income_change(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return le.income_change(_entries_90d(Tables(spark, folder), as_of))


def event_retirement(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    entries = _entries_90d(Tables(spark, folder), as_of)
    return le.event_retirement(le.event_signals(entries), le.retirement_evidence(entries))


def life_events(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return le.life_events(_entries_90d(Tables(spark, folder), as_of))


def life_event_actions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return le.life_event_actions(le.fired_events(_entries_90d(t, as_of)), t.bank_products)


def life_event_evidence(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return le.life_event_evidence(_entries_90d(Tables(spark, folder), as_of))


# --- recommendation ------------------------------------------------------------

def _pairs(t: Tables, as_of) -> DataFrame:
    return rc.eligibility(rc.recommendation_features(_features(t, as_of)), t.bank_products)


def recommendation_features(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rc.recommendation_features(_features(Tables(spark, folder), as_of)).drop("holdings")


def product_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    position = fe.account_position(t.customers, t.accounts)
    rec = position.join(t.customers.select("customer_id", "age"), "customer_id")
    return rc.product_eligibility(rc.eligibility(rec, t.bank_products))


def product_scores(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rc.product_scores(_pairs(Tables(spark, folder), as_of))


def product_scores_accounts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rc.product_scores_accounts(_pairs(Tables(spark, folder), as_of))


def product_scores_isas(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rc.product_scores_isas(_pairs(Tables(spark, folder), as_of))


def product_scores_savings(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rc.product_scores_savings(_pairs(Tables(spark, folder), as_of))


def recommend_products(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return rc.recommend_products(_pairs(t, as_of), t.bank_products)


# --- customers and sessions ------------------------------------------------------

def customer_lookup(spark: SparkSession, folder: str, normalise: bool = True) -> DataFrame:
    t = Tables(spark, folder)
    return cu.customer_lookup(t.session_events, t.customers, normalise)


def customer_activity(spark: SparkSession, folder: str, k: int = 200) -> DataFrame:
    t = Tables(spark, folder)
    return cu.customer_activity(t.customers, t.accounts, t.ledger_entries, k)


def balance_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cu.balance_summary(t.customers, t.accounts, t.ledger_entries)


def session_verification(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cu.session_verification(cu.lookups(t.session_events, t.customers))


def access_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cu.access_audit(t.session_events, cu.session_verification(cu.lookups(t.session_events, t.customers)))


def customer_features(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The shared customer-grain aggregate (demographics, account position, 90-day cash flow)
    that profile, wellbeing, recommendation and review jobs all derive from."""
    return _features(Tables(spark, folder), as_of)


def recommendation_reasons(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return rc.recommendation_reasons(rc.eligibility(rc.recommendation_features(_features(t, as_of)), t.bank_products))


def prepare_ledger(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the typed ledger, usable entries (``refused=false``) apart from refused ones; returns both."""
    t = Tables(spark, folder)
    path = output or f"{checkpoint_root(spark)}/ledger/run-{uuid.uuid4().hex}"
    entries = fe.prepare_ledger(t.ledger_entries, t.accounts)
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"):  # both at once, so that no task sorts its entries
        entries.withColumn("refused", F.col("refusal").isNotNull()).write.partitionBy("refused").parquet(path)
    return spark.read.parquet(path).select(*entries.columns)
