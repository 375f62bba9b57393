"""Customer profile: life stage, risk appetite, product gaps and premier eligibility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import MONEY, array_contains_substring

YOUNG_PRO, ESTABLISHED, FAMILY = "Young Professional", "Established Professional", "Young Family"
STUDENT, PRE_RETIRE, RETIRED = "Student / Early Career", "Pre-Retirement", "Retired"

# Product gaps, in report order: (number, code).
GAPS = [(1, "no_savings"), (2, "no_isa"), (3, "no_cash_isa"), (4, "no_investments"),
        (5, "no_lifetime_isa"), (6, "no_protection")]


def life_stage_expr(age: Column, childcare: Column) -> Column:
    """Six-way life stage from stored age; childcare turns a professional into a young family."""
    return (F.when(age.isNull(), F.lit(None).cast("string"))
            .when(age <= 24, STUDENT)
            .when(age <= 35, F.when(childcare, FAMILY).otherwise(YOUNG_PRO))
            .when(age <= 50, F.when(childcare, FAMILY).otherwise(ESTABLISHED))
            .when(age <= 65, PRE_RETIRE)
            .otherwise(RETIRED))


def life_stage(features: DataFrame) -> DataFrame:
    """Per customer: stored age, recent childcare spending and the life stage."""
    return features.select("customer_id", "age", "has_childcare",
                           life_stage_expr(F.col("age"), F.col("has_childcare")).alias("life_stage"))


def _holds(*needles: str) -> Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | array_contains_substring(F.col("holdings"), n)
    return cond


def risk_expr() -> Column:
    age = F.col("age")
    saver = (F.col("income_90d") > 0) & (F.col("savings_90d") * 100 >= F.col("income_90d") * 15)
    return (F.when(age.isNull(), F.lit(None).cast("string"))
            .when((age < 35) & saver, F.when(_holds("stocks", "shares"), "Adventurous").otherwise("Moderate"))
            .when(age >= 55, "Conservative")
            .otherwise("Moderate"))


def risk_appetite(features: DataFrame) -> DataFrame:
    """Adventurous, Moderate or Conservative from age, savings rate and investment holdings."""
    rate = F.when(F.col("income_90d") > 0,
                  F.col("savings_90d").cast("double") / F.col("income_90d").cast("double")
                  ).otherwise(F.lit(0.0))
    return features.select("customer_id", rate.alias("savings_rate"), risk_expr().alias("risk_appetite"))


def gaps_expr() -> Column:
    """Array of fired gap numbers and codes, in gap order."""
    age = F.col("age")
    conds = {
        1: ~_holds("savings", "isa", "bond"),
        2: ~_holds("isa"),
        3: _holds("isa") & ~_holds("cash isa"),
        4: ~_holds("stocks", "shares") & F.coalesce(age < 50, F.lit(False)),
        5: ~_holds("lifetime") & F.coalesce(age.between(18, 39), F.lit(False)),
        6: _holds("mortgage") & ~_holds("insurance", "protection"),
    }
    return F.array_compact(F.array(*[
        F.when(conds[no], F.struct(F.lit(no).alias("gap_no"), F.lit(code).alias("gap")))
        for no, code in GAPS]))


def product_gaps(features: DataFrame) -> DataFrame:
    """One row per fired gap, numbered 1-6 by rule."""
    return (features.select("customer_id", F.explode(gaps_expr()).alias("g"))
            .select("customer_id", F.col("g.gap_no").cast("int").alias("gap_no"), F.col("g.gap").alias("gap")))


def annual_income() -> Column:
    """Observed 90-day credits annualised: 4 times the 90-day sum."""
    return (F.col("income_90d") * 4).cast(MONEY)


def premier_expr() -> Column:
    return ((annual_income() >= 75000) | (F.col("total_assets") >= 100000)
            | F.coalesce(F.col("income_band") == "75k_plus", F.lit(False)))


def premier_eligibility(features: DataFrame) -> DataFrame:
    """Premier banking flag from annualised income, assets or income band."""
    return features.select("customer_id", annual_income().alias("annual_income"), "total_assets",
                           premier_expr().alias("premier_eligible"))


def customer_profile(features: DataFrame) -> DataFrame:
    """One profile row per customer, all derived from the shared feature frame."""
    rate = F.when(F.col("income_90d") > 0,
                  F.col("savings_90d").cast("double") / F.col("income_90d").cast("double")
                  ).otherwise(F.lit(0.0))
    return features.select(
        "customer_id", "name", "age", "income_band", "total_assets", "total_debt",
        "accessible_savings",
        (F.col("income_90d").cast("double") / 3.0).alias("monthly_income"),
        (F.col("expenses_90d").cast("double") / 3.0).alias("monthly_expenses"),
        rate.alias("savings_rate"),
        life_stage_expr(F.col("age"), F.col("has_childcare")).alias("life_stage"),
        risk_expr().alias("risk_appetite"),
        F.transform(gaps_expr(), lambda g: g["gap"]).alias("gaps"),
        premier_expr().alias("premier_eligible"))
