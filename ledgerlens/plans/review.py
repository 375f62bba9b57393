"""The full customer review: profile, life events, 30-day spending, wellbeing and
top products as one wide row per customer, written as a table.

The customer-grain feature aggregate is computed once and written to the
shared checkpoint folder; every section is derived from that written table,
so the ledger is aggregated once and a lost executor never forces the
features to be recomputed from the ledger.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import DEFAULT_AS_OF
from ledgerlens.functions.columns import as_date, iso_text_between, ordered_labels
from ledgerlens.operators import features as fe
from ledgerlens.operators import life_events as le
from ledgerlens.operators import profile as pf
from ledgerlens.operators import recommend as rc
from ledgerlens.operators import spending as sp
from ledgerlens.operators import wellbeing as wb
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.tables import Tables


def _ordered_values(df: DataFrame, order_col: str, value_col: str, name: str) -> DataFrame:
    """Per customer, ``value_col`` in ``order_col`` order (at most a handful per customer)."""
    return (df.groupBy("customer_id")
            .agg(F.array_sort(F.collect_list(F.struct(order_col, value_col))).alias("_v"))
            .select("customer_id", F.transform("_v", lambda s: s[value_col]).alias(name)))


def _events(t: Tables, as_of) -> DataFrame:
    entries = fe.customer_transactions(t.ledger_entries, t.accounts, as_of, 90)
    return _ordered_values(le.fired_events(entries), "event_no", "event", "events")


def _rating(t: Tables, features: DataFrame, as_of) -> DataFrame:
    budget = wb.budget_score(t.customers, wb.budget_variance(t.budgets, t.accounts, t.ledger_entries, as_of))
    return wb.wellbeing_score(wb.pillar_points(features, budget)).select("customer_id", F.col("total").alias("wellbeing_total"), "rating")


def _top_products(t: Tables, features: DataFrame) -> DataFrame:
    pairs = rc.eligibility(rc.recommendation_features(features), t.bank_products)
    return _ordered_values(rc.recommend_products(pairs, t.bank_products), "rank", "product_id", "top_products")


def build_full_review(t: Tables, features: DataFrame, as_of) -> DataFrame:
    """Assemble the review from a (materialised) feature frame and the raw tables."""
    profile = pf.customer_profile(features).select("customer_id", "life_stage", "premier_eligible")
    events, score, top = _events(t, as_of), _rating(t, features, as_of), _top_products(t, features)
    spend = sp.customer_spending_summary(t.ledger_entries, t.accounts, as_of)
    empty = F.array().cast("array<string>")
    zero = F.lit(0).cast("decimal(18,2)")
    return (features.select("customer_id")
            .join(profile, "customer_id", "left").join(events, "customer_id", "left")
            .join(spend, "customer_id", "left").join(score, "customer_id", "left")
            .join(top, "customer_id", "left")
            .select("customer_id", "life_stage", "premier_eligible",
                    F.coalesce(F.col("events"), empty).alias("events"),
                    F.coalesce(F.col("income"), zero).alias("income_30d"),
                    F.coalesce(F.col("expenses"), zero).alias("expenses_30d"),
                    F.coalesce(F.col("net"), zero).alias("net_30d"),
                    "wellbeing_total", "rating",
                    F.coalesce(F.col("top_products"), empty).alias("top_products")))


def full_review(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Compute and write the review table; returns the written table.

    ``output`` defaults to a new folder below the shared checkpoint folder.
    The shared feature aggregate is written next to it first.
    """
    t = Tables(spark, folder)
    base = output or f"{checkpoint_root(spark)}/full_review/run-{uuid.uuid4().hex}"
    features_path = f"{base}/customer_features"
    review_path = f"{base}/review"
    fe.customer_features(t.customers, t.accounts, t.ledger_entries, as_of).write.parquet(features_path)
    features = spark.read.parquet(features_path)
    build_full_review(t, features, as_of).write.parquet(review_path)
    return spark.read.parquet(review_path)


def customer_review_diff(spark: SparkSession, folder: str, from_date="2024-11-30", to_date=DEFAULT_AS_OF,
                         output: str | None = None) -> DataFrame:
    """Customers whose events, rating or top products differ between two dates, with both values.

    Only the ledger has a history, so the other tables are the same for both dates. The entries
    that either date can see are read once, written below ``output`` and serve both reviews.
    """
    t = Tables(spark, folder)
    base = output or f"{checkpoint_root(spark)}/review_diff/run-{uuid.uuid4().hex}"
    first, last = sorted((as_date(from_date), as_date(to_date)))
    seen = iso_text_between("date", first - dt.timedelta(days=90), last)
    t.ledger_entries.where(seen).write.parquet(f"{base}/entries")
    t = t.with_table("ledger_entries", spark.read.parquet(f"{base}/entries"))

    def review(as_of, suffix: str) -> DataFrame:
        features = fe.customer_features(t.customers, t.accounts, t.ledger_entries, as_of).checkpoint()
        joined = (features.select("customer_id").join(_events(t, as_of), "customer_id", "left")
                  .join(_rating(t, features, as_of), "customer_id", "left").join(_top_products(t, features), "customer_id", "left"))
        none = F.array().cast("array<string>")
        return joined.select("customer_id", F.coalesce("events", none).alias(f"events_{suffix}"), F.col("rating").alias(f"rating_{suffix}"),
                             F.coalesce("top_products", none).alias(f"top_products_{suffix}"))

    fields = ["events", "rating", "top_products"]
    changed = ordered_labels(*[(~F.col(f"{f}_before").eqNullSafe(F.col(f"{f}_after")), f) for f in fields])
    return (review(from_date, "before").join(review(to_date, "after"), "customer_id").withColumn("changed", changed).where(F.size("changed") > 0)
            .select("customer_id", "changed", *[f"{f}_{side}" for f in fields for side in ("before", "after")]))
