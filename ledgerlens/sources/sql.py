"""Ad-hoc read-only SQL over the bank and shop tables, behind a read-only guard.

A statement runs only if Spark's own parser reads it as a single query and the
analysed plan calls no Java code. A log of statements is audited as one
job by a rule on the text: comments and quoted literals are blanked out in one
left-to-right pass, then the statement must be a single query (it starts with
SELECT, WITH, VALUES or TABLE) without a keyword that changes data or the
catalogue.
"""

from __future__ import annotations

import re

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import BANK_TABLES, SHOP_TABLES, Tables

# Quoted literals and comments, matched left to right so that a quote inside a
# comment or a comment marker inside a string is read correctly.
# Possessive quantifiers keep the match of a very long literal from recursing.
LEXEMES = (r"(?s)\b[rR]'[^']*+'|\b[rR]\"[^\"]*+\"|'[^'\\]*+(?:(?:\\.|'')[^'\\]*+)*+'|\"[^\"\\]*+(?:\\.[^\"\\]*+)*+\""
           r"|`[^`]*+`|--[^\n]*+|/\*.*?\*/")
QUERY_STARTS = ["select", "with", "values", "table"]
WRITE_KEYWORDS = ["insert", "update", "delete", "drop", "truncate", "merge", "create", "alter", "grant",
                  "revoke", "load", "cache", "uncache", "refresh", "msck", "use", "set", "reset"]
WRITE_PATTERN = r"(?i)\b(" + "|".join(WRITE_KEYWORDS) + r")\b"
# Expressions of an analysed plan that call Java code, whatever name the statement used.
JAVA_CALLS = r'"class":"org\.apache\.spark\.sql\.catalyst\.expressions\.(?:CallMethodViaReflection|TryReflect)"'
FIRST_WORD = r"^\s*\(*\s*([A-Za-z]+)"
# The ten verbs a bare prefix check refuses (a weaker rule, reported for comparison).
PREFIX_VERBS = ["INSERT", "UPDATE", "DELETE", "DROP", "TRUNCATE", "MERGE", "CREATE", "ALTER", "GRANT", "REVOKE"]

# Placeholder table names: {dataset}.<name> and {ecommerce_dataset}.<name>.
BANK_NAMES = {**{t: t for t in BANK_TABLES}, "transactions": "ledger_entries"}
SHOP_NAMES = {**{t: t for t in SHOP_TABLES}, "users": "shop_users", "products": "shop_products",
              "orders": "shop_orders"}


class RefusedStatement(ValueError):
    """The read-only guard refused a statement."""


def guard_reason(sql: str | None) -> str | None:
    """Why the guard refuses ``sql``, or None when it is a single read-only query."""
    if sql is None or not sql.strip():
        return "empty"
    body = re.sub(LEXEMES, " ", sql).strip()
    body = re.sub(r";\s*$", "", body)
    if not body.strip():
        return "empty"
    if ";" in body:
        return "multiple_statements"
    m = re.match(FIRST_WORD, body)
    if not m or m.group(1).lower() not in QUERY_STARTS:
        return "not_a_query"
    if re.search(WRITE_PATTERN, body):
        return "write_keyword"
    return None


def guard_reason_column(sql: Column | str) -> Column:
    """``guard_reason`` as a Column expression (NULL when the statement is accepted)."""
    sql = F.col(sql) if isinstance(sql, str) else sql
    body = F.regexp_replace(F.regexp_replace(sql, LEXEMES, " "), r";\s*$", "")
    body = F.regexp_replace(body, r"^\s+|\s+$", "")
    first = F.lower(F.regexp_extract(body, FIRST_WORD, 1))
    return (F.when(sql.isNull() | (body == ""), "empty")
            .when(body.contains(";"), "multiple_statements")
            .when(~first.isin(*QUERY_STARTS), "not_a_query")
            .when(body.rlike(WRITE_PATTERN), "write_keyword"))


def prefix_guard_refuses(sql: Column) -> Column:
    """The bare prefix rule: refuse only when the trimmed text starts with a write verb."""
    upper = F.upper(F.regexp_replace(sql, r"^\s+", ""))
    cond = F.lit(False)
    for verb in PREFIX_VERBS:
        cond = cond | upper.startswith(verb)
    return F.coalesce(cond, F.lit(False))


def resolve_placeholders(sql: str, bank_prefix: str = "", shop_prefix: str = "") -> str:
    """Replace ``{dataset}.t`` and ``{ecommerce_dataset}.t`` with registered table names."""
    def bank(m):
        return bank_prefix + BANK_NAMES.get(m.group(1).lower(), m.group(1))

    def shop(m):
        return shop_prefix + SHOP_NAMES.get(m.group(1).lower(), m.group(1))

    sql = re.sub(r"\{ecommerce_dataset\}\.(\w+)", shop, sql)
    return re.sub(r"\{dataset\}\.(\w+)", bank, sql)


def run_sql(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run one read-only statement over the registered tables; refuse anything else."""
    sql = resolve_placeholders(sql or "")
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(sql)
    except ParseException as error:
        raise RefusedStatement("statement refused by the read-only guard: not a single query") from error
    found = spark.sql(sql, args=args)
    if re.search(JAVA_CALLS, found._jdf.queryExecution().analyzed().toJSON()):
        raise RefusedStatement("statement refused by the read-only guard: it calls Java code")
    return found


def register_tables(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Register the stored tables of ``folder`` as temporary views under their names."""
    Tables(spark, folder).register_views(names)


def sql_guard_audit(tool_logs: DataFrame, tools: tuple[str, ...] = ("run_sql", "sales_sql")) -> DataFrame:
    """Every statement sent to the SQL tools, with the read-only guard's verdict.

    One row per distinct call: the statement (NULL when the call carried none),
    whether the guard accepts it and why not, and whether the bare prefix rule
    would have let it through.
    """
    calls = (tool_logs.where(F.col("tool_name").isin(*tools)).dropDuplicates(["call_id"])
             .select("call_id", "session_id", "ts", "tool_name",
                     F.get_json_object("args", "$.sql").alias("sql"), "success"))
    reason = guard_reason_column(F.col("sql"))
    return calls.select("call_id", "session_id", "ts", "tool_name", "sql",
                        reason.isNull().alias("accepted"), reason.alias("refusal"),
                        (~prefix_guard_refuses(F.col("sql")) & F.col("sql").isNotNull()).alias("prefix_rule_accepts"),
                        F.col("success").alias("logged_success"))
