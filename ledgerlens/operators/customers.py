"""Customer lookup, activity and balances, and the session identity-verification log.

Verification is a fold over each session's lookups in ``seq`` order. It is
computed from runs of equal ids with running totals over the table sorted by
(session, seq) (see ``session_verification``), never by gathering a session
into one array or one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import MONEY, iso_date, money
from ledgerlens.functions.ranking import global_row_number, running_totals


def _strip(col):
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def customer_lookup(session_events: DataFrame, customers: DataFrame, normalise: bool = True) -> DataFrame:
    """Every distinct id typed into a lookup, resolved to found or not found."""
    typed = (session_events.where((F.col("kind") == "lookup") & F.col("customer_id").isNotNull())
             .select(F.col("customer_id").alias("typed_id")).distinct())
    matched = F.upper(_strip(F.col("typed_id"))) if normalise else F.col("typed_id")
    cust = customers.select(F.col("customer_id").alias("matched_id"), "name", "dob", "postcode",
                            F.lit(True).alias("hit"))
    return (typed.withColumn("matched_id", matched)
            .join(cust, "matched_id", "left")
            .select("typed_id", "matched_id",
                    (F.coalesce(F.col("hit"), F.lit(False)) & (F.col("matched_id") != "")).alias("found"),
                    "name", "dob", "postcode"))


def customer_activity(customers: DataFrame, accounts: DataFrame, ledger: DataFrame, k: int = 200) -> DataFrame:
    """Per customer: accounts with their ledger entries, the newest k rows.

    A customer's newest k rows are among the newest k of each account, so the
    ledger is cut to those before it meets the accounts. Spark keeps a partial
    top-k per task ahead of either shuffle: however busy an account is, no task
    sends more than k of its entries.
    """
    newest = [F.col("entry_date").desc_nulls_last(), F.col("amount").asc_nulls_last(),
              F.col("description").asc_nulls_last(), F.col("category").asc_nulls_last()]
    acc = (customers.select("customer_id")
           .join(accounts.select("account_id", "customer_id", "product_type",
                                 money("balance").alias("balance")), "customer_id"))
    led = ledger.select("account_id", iso_date("date").alias("entry_date"), "description",
                        money("amount").alias("amount"), "category").where(F.col("account_id").isNotNull())
    led = (led.withColumn("_newest", F.row_number().over(Window.partitionBy("account_id").orderBy(*newest)))
           .where(F.col("_newest") <= k).drop("_newest"))
    rows = acc.join(led, "account_id", "left")
    w = Window.partitionBy("customer_id").orderBy(*newest, F.col("account_id").asc_nulls_last())
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("customer_id", F.col("rank").cast("int").alias("rank"), "account_id", "product_type",
                    "balance", "entry_date", "description", "amount", "category"))


def balance_summary(customers: DataFrame, accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per customer: net balance, all-time debits and the list of accounts."""
    owned = accounts.where(F.col("customer_id").isNotNull())
    amt = money("amount")
    debits_per_account = (ledger.where(amt < 0).groupBy("account_id")
                          .agg(F.sum(-amt).alias("debits")))
    debits = (debits_per_account.join(owned.select("account_id", "customer_id"), "account_id")
              .groupBy("customer_id").agg(F.sum("debits").alias("total_debits")))
    acc_list = (owned.groupBy("customer_id")
                .agg(F.sum(money("balance")).alias("net_balance"),
                     F.array_sort(F.collect_list(F.struct("account_id", "product_type",
                                                          money("balance").alias("balance"))))
                     .alias("accounts")))
    empty = F.array().cast("array<struct<account_id:string,product_type:string,balance:decimal(18,2)>>")
    return (customers.select("customer_id").join(acc_list, "customer_id", "left")
            .join(debits, "customer_id", "left")
            .select("customer_id",
                    F.coalesce(F.col("net_balance"), F.lit(0)).cast(MONEY).alias("net_balance"),
                    F.coalesce(F.col("total_debits"), F.lit(0)).cast(MONEY).alias("total_debits"),
                    F.coalesce(F.col("accounts"), empty).alias("accounts")))


def lookups(session_events: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct lookup events with the typed id (NULL as '') and whether it exists exactly."""
    ev = (session_events.where(F.col("kind") == "lookup")
          .select("session_id", "seq", F.coalesce(F.col("customer_id"), F.lit("")).alias("lookup_id"))
          .dropDuplicates(["session_id", "seq"]))
    known = customers.select(F.col("customer_id").alias("lookup_id"), F.lit(True).alias("known"))
    return (ev.join(known, "lookup_id", "left")
            .withColumn("exists", F.coalesce(F.col("known"), F.lit(False))).drop("known"))


def session_verification(lookup_events: DataFrame) -> DataFrame:
    """Replay each session's lookups: outcome and verified state after each one.

    Rules: unverified + existing id -> verified; unverified + unknown id ->
    not_found; verified + same id -> unchanged; verified + any other id ->
    reset to unverified (the new id is not checked).

    Consecutive lookups of the same id form a run. A run entered unverified
    ends verified iff its id exists; a run entered verified starts with a reset
    and ends verified iff its id exists and it has at least two lookups. So an
    existing single-lookup run toggles the state and every other run fixes it:
    the state after a run is the last fixed value in its session (unverified at
    the session start) flipped once per toggle since then.

    Everything is computed with running totals over the table sorted by
    (session, seq) and equi-joins on unique row or run numbers, so a session
    holding a large share of all lookups is spread over many tasks.
    """
    rows = global_row_number(lookup_events, [F.col("session_id").asc(), F.col("seq").asc()], "row_no")
    prev = rows.select((F.col("row_no") + 1).alias("row_no"), F.col("session_id").alias("prev_session"),
                       F.col("lookup_id").alias("prev_id"))
    starts = (rows.join(prev, "row_no", "left")
              .withColumn("new_session", F.coalesce(F.col("prev_session") != F.col("session_id"), F.lit(True)))
              .withColumn("new_run", F.col("new_session") | (F.col("prev_id") != F.col("lookup_id"))))
    numbered = running_totals(starts, [F.col("row_no")], sums={"run_id": F.col("new_run").cast("long")})
    runs = (numbered.groupBy("run_id")
            .agg(F.first("session_id").alias("session_id"), F.count(F.lit(1)).alias("run_len"),
                 F.first("exists").alias("exists"), F.min("row_no").alias("first_row"),
                 F.max(F.col("new_session").cast("int")).alias("session_start")))
    toggle = (F.col("exists") & (F.col("run_len") == 1)).cast("long")
    fixed = ~(F.col("exists") & (F.col("run_len") == 1))
    fixed_value = (F.col("exists") & (F.col("run_len") >= 2)).cast("long")
    scanned = running_totals(
        runs.withColumn("toggle", toggle), [F.col("run_id")],
        sums={"toggles_upto": F.col("toggle")},
        maxes={"session_first": F.when(F.col("session_start") == 1, F.col("run_id")),
               "fixed_code": F.when(fixed, F.col("run_id") * 2 + fixed_value)})
    # Toggles counted before the session start and up to the latest fixed run;
    # both counts only grow along the order, so a running maximum finds them.
    anchors = running_totals(
        scanned, [F.col("run_id")],
        maxes={"toggles_at_session": F.when(F.col("session_start") == 1, F.col("toggles_upto") - F.col("toggle")),
               "toggles_at_fixed": F.when(fixed, F.col("toggles_upto"))})
    has_base = F.coalesce(F.floor(F.col("fixed_code") / 2) >= F.col("session_first"), F.lit(False))
    base_value = F.when(has_base, F.col("fixed_code") % 2 == 1).otherwise(F.lit(False))
    since = F.col("toggles_upto") - F.when(has_base, F.col("toggles_at_fixed")).otherwise(F.col("toggles_at_session"))
    exits = anchors.select("run_id", "session_start", "first_row", "exists",
                           (base_value != (since % 2 == 1)).alias("exit_verified"))
    entry = exits.select((F.col("run_id") + 1).alias("run_id"), F.col("exit_verified").alias("prev_exit"))
    run_state = (exits.join(entry, "run_id", "left")
                 .select("run_id", "first_row",
                         (F.coalesce(F.col("prev_exit"), F.lit(False)) & (F.col("session_start") == 0))
                         .alias("entry_verified")))
    joined = numbered.join(run_state, "run_id").withColumn("pos", F.col("row_no") - F.col("first_row"))
    entry_v, exists, p = F.col("entry_verified"), F.col("exists"), F.col("pos")
    outcome = (F.when(~entry_v, F.when(exists, F.when(p == 0, "verified").otherwise("unchanged"))
                      .otherwise("not_found"))
               .when(p == 0, "reset")
               .when(exists, F.when(p == 1, "verified").otherwise("unchanged"))
               .otherwise("not_found"))
    verified = F.col("outcome").isin("verified", "unchanged")
    return (joined.withColumn("outcome", outcome)
            .select("session_id", "seq", "lookup_id", "outcome", verified.alias("verified"),
                    F.when(verified, F.col("lookup_id")).alias("verified_customer_id")))


def access_audit(session_events: DataFrame, verification: DataFrame) -> DataFrame:
    """Each personal-data request with its effective customer and the gate's outcome.

    An as-of join: the state at a request is that after the session's latest
    earlier lookup. Requests and lookup states are numbered in one (session,
    seq) order; a running maximum finds each row's latest lookup and session
    start, and the lookup's state is fetched by an equi-join on its number.
    """
    req = (session_events.where(F.col("kind") == "request")
           .select("session_id", "seq", F.coalesce(F.col("customer_id"), F.lit("")).alias("requested_id"))
           .dropDuplicates(["session_id", "seq"])
           .select("session_id", "seq", "requested_id", F.lit(True).alias("is_request")))
    looks = verification.select("session_id", "seq", F.lit(None).cast("string").alias("requested_id"),
                                F.lit(False).alias("is_request"))
    rows = global_row_number(req.unionByName(looks), [F.col("session_id").asc(), F.col("seq").asc()], "row_no")
    prev = rows.select((F.col("row_no") + 1).alias("row_no"), F.col("session_id").alias("prev_session"))
    marked = (rows.join(prev, "row_no", "left")
              .withColumn("new_session", F.coalesce(F.col("prev_session") != F.col("session_id"), F.lit(True))))
    scanned = running_totals(marked, [F.col("row_no")],
                             maxes={"session_row": F.when(F.col("new_session"), F.col("row_no")),
                                    "lookup_row": F.when(~F.col("is_request"), F.col("row_no"))})
    states = (rows.where(~F.col("is_request"))
              .join(verification.select("session_id", "seq", "verified", "verified_customer_id"),
                    ["session_id", "seq"])
              .select(F.col("row_no").alias("lookup_row"), "verified", "verified_customer_id"))
    at = (scanned.where("is_request")
          .withColumn("lookup_row", F.when(F.col("lookup_row") >= F.col("session_row"), F.col("lookup_row")))
          .join(states, "lookup_row", "left"))
    verified = F.coalesce(F.col("verified"), F.lit(False))
    vid = F.col("verified_customer_id")
    effective = F.when(F.col("requested_id") != "", F.col("requested_id")).otherwise(vid)
    outcome = (F.when(effective.isNull(), "no_id").when(~verified, "not_verified").otherwise("allowed"))
    return at.select("session_id", "seq", "requested_id", effective.alias("effective_id"),
                     outcome.alias("outcome"),
                     ((outcome == "allowed") & (F.col("requested_id") != "")
                      & (F.col("requested_id") != F.coalesce(vid, F.lit("")))).alias("id_mismatch"))
