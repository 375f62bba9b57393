"""Newline-delimited JSON loads against declared schemas, and dataset reloads.

Reads never infer a schema. A reload first reads and checks every file, and
only when all of them are sound replaces the target tables, so a bad file
leaves every table as it was.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ledgerlens.sources.tables import BANK_TABLES, REQUIRED_COLUMNS, SCHEMAS, SHOP_TABLES

CORRUPT = "_corrupt_record"


class LoadError(RuntimeError):
    """A reload was refused before any table was written; ``report`` says why."""

    def __init__(self, message: str, report: list[tuple] | None = None):
        super().__init__(message)
        self.report = report or []


def read_ndjson(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one table's NDJSON file with its declared schema, failing fast on bad lines.

    A line that is not a JSON object, or whose value does not fit a declared
    type, fails the job whichever columns are used, a bare count included; no
    partial result is returned. Unknown keys are ignored; absent keys read as
    NULL; blank lines are skipped; text is kept as is.
    """
    rows = _records(spark.read.text(path), SCHEMAS[table])
    sound = F.when(_is_bad(), F.raise_error(F.concat(F.lit(f"bad {table} record: "), F.substring("value", 1, 200)))
                   .cast("boolean")).otherwise(True)
    return rows.where(sound).select("record.*").drop(CORRUPT)


def _records(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Text lines (``value``) with their parsed ``record``, which keeps a line that does not fit in CORRUPT."""
    fields = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType(), True)])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "false"}
    return (lines.where(F.col("value").rlike(r"\S"))
            .select("value", F.from_json("value", fields, options).alias("record")))


def _is_bad() -> Column:
    """Whether a line is no JSON object or holds a value of the wrong type."""
    return F.col("record").isNull() | F.col(f"record.{CORRUPT}").isNotNull() | ~F.col("value").rlike(r"^\s*\{")


def sound_records(lines: DataFrame, schema: T.StructType, required: Sequence[str], name: str) -> DataFrame:
    """Lines of JSON (``value``) as rows of ``schema``; whoever reads a column fails at a record that does not fit.

    A record is refused if it is no JSON object, a value has the wrong type, or a ``required``
    column is null or absent. Blank lines are skipped.
    """
    bad = _is_bad()
    for column in required:
        bad = bad | F.col(f"record.`{column}`").isNull()
    failure = F.raise_error(F.concat(F.lit(f"bad {name} record: "), F.substring("value", 1, 200)))
    checked = F.when(bad, failure).otherwise(F.col("record"))
    return _records(lines, schema).select(checked.alias("record")).select("record.*").drop(CORRUPT)


def inline_lines(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    """Rows written in code or a manifest, as lines of JSON (``value``)."""
    return spark.createDataFrame([(_as_line(row),) for row in rows], "value string")


def parsed_count(df: DataFrame) -> int:
    """Row count that parses every field of every row.

    A bare ``count()`` reads no column, so a JSON reader would skip the values
    and a malformed record would go unnoticed until the write.
    """
    every_field = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.length(every_field)).alias("chars")).collect()[0]["n"]


def _read_if_present(spark: SparkSession, path: str | None, table: str) -> DataFrame | None:
    """The file's rows, or None when no path is given or nothing exists there."""
    if not path:
        return None
    try:
        return read_ndjson(spark, path, table)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def load_bank_dataset(spark: SparkSession, files: Mapping[str, str | None], database: str) -> DataFrame:
    """Truncate and reload the bank tables of ``database`` from NDJSON files.

    ``files`` maps table name to file path (None or a missing path: skipped).
    Every present file is read and counted first (a malformed file fails here,
    before any write); then each table is replaced. Returns one row per table:
    table_name, rows_loaded (NULL when skipped) and status.
    """
    checked: list[tuple[str, DataFrame | None, int | None]] = []
    for name in BANK_TABLES:
        df = _read_if_present(spark, files.get(name), name)
        checked.append((name, df, None if df is None else parsed_count(df)))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, df, _ in checked:
        if df is not None:
            df.write.mode("overwrite").saveAsTable(f"{database}.{name}")
    report = [(name, n, "skipped" if df is None else "loaded") for name, df, n in checked]
    return spark.createDataFrame(report, "table_name string, rows_loaded bigint, status string")


def _as_line(row: Mapping) -> str:
    """An inline row as a line of JSON, so that it meets the same checks as a file's."""
    return json.dumps(dict(row), default=lambda v: float(v) if isinstance(v, Decimal) else str(v))


def _checked(lines: DataFrame, table: str) -> DataFrame:
    """Every record with ``bad``: a required field is NULL or absent, or a value has the wrong type."""
    missing = _is_bad()
    for c in REQUIRED_COLUMNS[table]:
        missing = missing | F.col(f"record.{c}").isNull()
    return _records(lines, SCHEMAS[table]).select("record.*", missing.alias("bad")).drop(CORRUPT)


def load_shop_dataset(spark: SparkSession, database: str, files: Mapping[str, str] | None = None,
                      rows: Mapping[str, Sequence[dict]] | None = None) -> DataFrame:
    """Reload the shop tables from NDJSON files or inline rows, all fields required.

    Each table comes from a file or from inline rows, never both; inline dates
    may be ISO text. Every record is checked before anything is written; any
    bad record fails the whole load with a ``LoadError`` whose report names the
    first offending table and its number of bad records. On success returns
    table_name, rows_loaded and bad_records (0) per table.
    """
    files, rows = dict(files or {}), dict(rows or {})
    both = sorted(set(files) & set(rows))
    if both:
        raise ValueError(f"tables given both as a file and as inline rows: {both}")
    frames: list[tuple[str, DataFrame, int]] = []
    for name in SHOP_TABLES:
        if name in files:
            lines = spark.read.text(files[name])
        elif name in rows:
            lines = inline_lines(spark, rows[name])
        else:
            continue
        df = _checked(lines, name)
        total, bad = df.agg(F.count(F.lit(1)), F.count_if("bad")).first()
        if bad:
            raise LoadError(f"{bad} bad records in {name}; nothing was written", [(name, total, bad)])
        frames.append((name, df.drop("bad"), total))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, df, _ in frames:
        df.write.mode("overwrite").saveAsTable(f"{database}.{name}")
    report = [(name, total, 0) for name, _, total in frames]
    return spark.createDataFrame(report, "table_name string, rows_loaded bigint, bad_records bigint")


def ndjson_paths(folder: str, tables: Sequence[str]) -> dict[str, str]:
    """``{table: folder/table.json}`` for the given tables."""
    return {t: os.path.join(folder, f"{t}.json") for t in tables}


def resolve_variables(text: str, env: Mapping[str, str]) -> str:
    """Replace ``${NAME}`` with ``env[NAME]``; an unknown name is an error."""
    def value(m):
        if m.group(1) not in env:
            raise KeyError(f"undefined variable {m.group(1)!r} in {text!r}")
        return env[m.group(1)]
    return re.sub(r"\$\{(\w+)\}", value, text)


def load_manifest(spark: SparkSession, manifest: Mapping, env: Mapping[str, str] | None = None) -> DataFrame:
    """Reload one dataset described by a manifest (a parsed YAML or JSON mapping).

    The manifest names a ``dataset`` (the database, ``${VAR}`` allowed) and its
    ``tables``: a mapping from table name to ``{"file": path}`` or
    ``{"rows": [...]}`` (never both; ``${VAR}`` allowed in paths). Bank
    datasets (tables named like the bank tables) reload from files with
    missing files skipped; shop datasets check every required field first.
    Returns the load report.
    """
    env = dict(os.environ if env is None else env)
    database = resolve_variables(str(manifest["dataset"]), env)
    tables = manifest.get("tables", {})
    files, rows = {}, {}
    for name, spec in tables.items():
        if "file" in spec and "rows" in spec:
            raise ValueError(f"table {name} is given both as a file and as inline rows")
        if "file" in spec:
            files[name] = resolve_variables(str(spec["file"]), env)
        elif "rows" in spec:
            rows[name] = spec["rows"]
    if set(tables) <= set(BANK_TABLES):
        if rows:
            raise ValueError("bank tables load from files only")
        return load_bank_dataset(spark, files, database)
    if set(tables) <= set(SHOP_TABLES):
        return load_shop_dataset(spark, database, files=files, rows=rows)
    raise ValueError(f"a manifest covers either bank or shop tables: {sorted(tables)}")
