"""Product recommendation: recommender features, eligibility gates, scores and top five.

Every customer is paired with every catalogue product. The catalogue is a
small dimension (one row per product the bank sells); Spark picks the side to
broadcast from the sizes it measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import MONEY, array_contains_substring
from ledgerlens.functions.rules import PRODUCT_ALIASES
from ledgerlens.operators.profile import (
    ESTABLISHED, FAMILY, PRE_RETIRE, RETIRED, STUDENT, YOUNG_PRO, annual_income,
)

ACCOUNT_TYPES = ["current_account", "mortgage", "help_to_save", "insurance"]
ISA_TYPES = ["cash_isa", "stocks_isa", "lifetime_isa", "junior_isa"]
SAVINGS_TYPES = ["fixed_bond", "easy_access_savings", "regular_saver"]


def recommendation_features(features: DataFrame) -> DataFrame:
    """Per customer: annual income with band floors, assets, holding flags, own life stage."""
    band = F.col("income_band")
    income = annual_income()
    floored = (F.when(band == "75k_plus", F.greatest(income, F.lit(76000).cast(MONEY)))
               .when(band == "40k_75k", F.greatest(income, F.lit(40000).cast(MONEY)))
               .otherwise(income))
    age, care = F.col("age"), F.col("has_childcare")
    stage = (F.when(age.isNull(), F.lit(None).cast("string"))
             .when(~F.col("has_current"), F.when(age <= 24, STUDENT).otherwise(YOUNG_PRO))
             .when(age <= 24, STUDENT)
             .when(age <= 35, F.when(care, FAMILY).otherwise(YOUNG_PRO))
             .when(age <= 50, F.when(care, FAMILY).otherwise(ESTABLISHED))
             .when(age <= 65, PRE_RETIRE)
             .otherwise(RETIRED))
    premier_q = F.coalesce(band == "75k_plus", F.lit(False)) | (F.col("total_assets") >= 100000)
    return features.select("customer_id", "age", "income_band", floored.cast(MONEY).alias("annual_income"),
                           "total_assets", "has_current", "has_mortgage", "has_childcare",
                           premier_q.alias("premier_qualified"), stage.alias("rec_life_stage"),
                           "holdings")


def _aliases() -> Column:
    pairs = []
    for ptype, aliases in PRODUCT_ALIASES.items():
        pairs += [F.lit(ptype), F.array(*[F.lit(a) for a in aliases])]
    return F.coalesce(F.create_map(*pairs)[F.col("product_type")],
                      F.array(F.regexp_replace(F.col("product_type"), "_", " ")))


def eligibility(rec: DataFrame, products: DataFrame) -> DataFrame:
    """Every (customer, product) pair with held, age_ok, current_ok and the refusal."""
    cat = products.select(F.col("product_id"), F.col("name").alias("product_name"), "product_type",
                          "min_age", "max_age", "requires_current_account", "min_balance")
    pairs = rec.join(cat, F.lit(True), "inner")
    aliases = _aliases()
    held = F.coalesce(F.exists("holdings", lambda h: F.exists(aliases, lambda a: h.contains(a))),
                      F.lit(False))
    age = F.col("age")
    age_ok = (age.isNotNull() & (F.col("min_age").isNull() | (age >= F.col("min_age")))
              & (F.col("max_age").isNull() | (age <= F.col("max_age"))))
    current_ok = ~F.coalesce(F.col("requires_current_account"), F.lit(False)) | F.col("has_current")
    refusal = F.when(~age_ok, "age").when(~current_ok, "needs_current_account")
    return pairs.select("*", held.alias("held"), age_ok.alias("age_ok"), current_ok.alias("current_ok"),
                        refusal.alias("refusal"))


def product_eligibility(pairs: DataFrame) -> DataFrame:
    return pairs.select("customer_id", "product_id", "held", "age_ok", "current_ok", "refusal")


def _rules() -> list[tuple[str, Column, Column, list[list[tuple[Column, int, str]]]]]:
    """Every product's score and the reasons for it, from one table.

    A rule has a product type, which products of that type it is for, who scores 0 (wherever that
    is true), and the parts that make up the score. Of each part's (condition, points, reason)
    the first that holds counts; a part with 0 points only adds a reason.
    """
    stage, held, age, always = F.col("rec_life_stage"), F.col("held"), F.col("age"), F.lit(True)
    name, assets, mortgage = F.lower(F.col("product_name")), F.col("total_assets"), F.col("has_mortgage")
    premier, student = name.contains("premier"), name.contains("student")
    band = lambda b: F.coalesce(F.col("income_band") == b, F.lit(False))
    holds = lambda word: array_contains_substring(F.col("holdings"), word)
    pro, too_little = stage.isin(YOUNG_PRO, ESTABLISHED), assets < F.coalesce(F.col("min_balance"), F.lit(0.0)).cast(MONEY)
    return [
        ("current_account", premier, ~F.col("premier_qualified") | holds("premier"),
         [[(band("75k_plus"), 90, "premier_income"), (always, 90, "premier_assets")]]),
        ("current_account", student, (age > 25) | held, [[(always, 70, "student_perks")]]),
        ("current_account", always, held | F.col("premier_qualified"), [[(always, 40, "no_fee")]]),
        ("mortgage", always, mortgage, [[(pro | (stage == FAMILY), 55, "home_buyer"), (always, 30, "available")]]),
        ("help_to_save", always, ~band("under_25k"), [[(always, 82, "state_bonus")]]),
        ("insurance", always, F.lit(False),
         [[(mortgage, 92, "homeowner_cover"), (always, 35, "contents_cover")], [(mortgage, 0, "home_emergency")]]),
        ("cash_isa", always, held,
         [[(always, 75, "tax_free")], [(F.col("annual_income") > 50000, 10, "higher_rate")], [(pro, 10, "accumulation")]]),
        ("stocks_isa", always, held,
         [[(age < 50, 70, "long_horizon"), (always, 45, "moderate_growth")], [(pro | (stage == FAMILY), 15, "wealth_building")]]),
        ("lifetime_isa", always, held | (age < 18) | (age > 39),
         [[(always, 85, "state_bonus")], [(~mortgage, 10, "first_home")], [(age >= 36, 8, "closing_soon")]]),
        ("junior_isa", always, ~F.col("has_childcare") | held, [[(always, 88, "child_savings")], [(always, 0, "child_allowance")]]),
        ("fixed_bond", always, held | too_little,
         [[(stage.isin(PRE_RETIRE, RETIRED), 80, "retirement_income"), (assets > 20000, 65, "excess_cash"), (always, 40, "no_risk")],
          [(always, 0, "fixed_rate")]]),
        ("easy_access_savings", always, holds("savings"),
         [[(always, 60, "emergency_fund")], [(stage.isin(YOUNG_PRO, STUDENT), 10, "variable_income")]]),
        ("regular_saver", always, ~F.col("has_current") | held, [[(always, 78, "high_rate")], [(always, 0, "saving_habit")]]),
    ]


def _first(part: list[tuple[Column, int, str]], value: int) -> Column:
    """Points (1) or reason (2) of the first condition of a part that holds; null if none does."""
    found = F
    for choice in part:
        found = found.when(choice[0], choice[value])
    return found


def _by_rule(result) -> Column:
    """``result`` (who is excluded, parts) of the rule for each row's product; null for an unknown type."""
    found = F
    for kind, which, excluded, parts in _rules():
        found = found.when((F.col("product_type") == kind) & which, result(excluded, parts))
    return found


def _score() -> Column:
    points = lambda parts: sum(F.coalesce(_first(part, 1), F.lit(0)) for part in parts)
    return _by_rule(lambda excluded, parts: F.when(excluded, 0).otherwise(points(parts)))


def _scored(pairs: DataFrame, types: list[str]) -> DataFrame:
    return (pairs.where(F.col("refusal").isNull() & F.col("product_type").isin(types))
            .select("customer_id", "product_id", _score().cast("int").alias("score")))


def product_scores_accounts(pairs: DataFrame) -> DataFrame:
    return _scored(pairs, ACCOUNT_TYPES)


def product_scores_isas(pairs: DataFrame) -> DataFrame:
    return _scored(pairs, ISA_TYPES)


def product_scores_savings(pairs: DataFrame) -> DataFrame:
    return _scored(pairs, SAVINGS_TYPES)


def score_expr() -> Column:
    """Score of any pair: 0 when refused or of an unknown type."""
    return F.when(F.col("refusal").isNotNull(), 0).otherwise(
        F.coalesce(_score(), F.lit(0))).cast("int")


def product_scores(pairs: DataFrame) -> DataFrame:
    return pairs.select("customer_id", "product_id", "refusal", score_expr().alias("score"))


def recommendation_reasons(pairs: DataFrame) -> DataFrame:
    """Why each product suits a customer: the reasons behind every score above zero, in the order of the rules."""
    reasons = _by_rule(lambda excluded, parts: F.array_compact(F.array(*[_first(part, 2) for part in parts])))
    return pairs.where(score_expr() > 0).select("customer_id", "product_id", reasons.alias("reasons"))


def recommend_products(pairs: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Per customer, the k best products scoring above zero, with catalogue details."""
    scored = pairs.select("customer_id", "product_id", score_expr().alias("score")).where(F.col("score") > 0)
    w = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("product_id").asc())
    top = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    details = products.select("product_id", "name", "product_type", "interest_rate", "monthly_fee",
                              "max_annual_deposit", "min_balance", "features")
    return (top.join(details, "product_id")
            .select("customer_id", F.col("rank").cast("int").alias("rank"), "product_id", "score", "name",
                    "product_type", "interest_rate", "monthly_fee", "max_annual_deposit", "min_balance",
                    "features"))
