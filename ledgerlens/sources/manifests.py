"""Datasets declared in a folder of manifests: created where missing, and reloaded together.

A manifest is a YAML or JSON file with the name of a dataset and its tables::

    dataset: ${BANK_DATASET}
    tables:
      - name: customers
        schema:
          - {name: customer_id, type: STRING, mode: REQUIRED}
          - {name: age, type: INTEGER}
        seed_file: seeds/customers.json     # or seed_data: [{customer_id: C1, age: 40}]

Every seed of every dataset is first read, checked and written to a folder of its own. Only when
all of them are sound do the tables change, each by pointing at its new folder.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.ndjson import LoadError, inline_lines, resolve_variables, sound_records
from ledgerlens.sources.published import new_version, publish

TYPES = {"STRING": T.StringType(), "INTEGER": T.LongType(), "FLOAT": T.DoubleType(), "BOOLEAN": T.BooleanType(),
         "DATE": T.DateType(), "TIMESTAMP": T.TimestampType()}
REPORT = "dataset string, table_name string, status string, rows_loaded bigint"


def read_manifests(spark: SparkSession, folder: str) -> list[dict]:
    """The manifests of a folder, in the order of their file names; other files are passed over."""
    files = (spark.read.text(f"{folder.rstrip('/')}/*.{{json,yaml,yml}}", wholetext=True)
             .select("_metadata.file_name", "value").orderBy("file_name").collect())
    return [_parsed(name, text) for name, text in files]


def _parsed(name: str, text: str) -> dict:
    if name.endswith(".json"):
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise LoadError(f"{name}: reading YAML needs the package PyYAML; write the manifest as JSON") from error
    return yaml.safe_load(text)


def _schema(table: Mapping) -> tuple[T.StructType, list[str]]:
    """The declared columns of a table, and those that must have a value."""
    fields = table.get("schema") or []
    wrong = sorted({str(f.get("type")) for f in fields if str(f.get("type")).upper() not in TYPES})
    if wrong or not fields:
        raise LoadError(f"table {table['name']} has no columns or columns of unknown types: {wrong}")
    return (T.StructType([T.StructField(f["name"], TYPES[str(f["type"]).upper()]) for f in fields]),
            [f["name"] for f in fields if str(f.get("mode", "NULLABLE")).upper() == "REQUIRED"])


def _seed_lines(spark: SparkSession, table: Mapping, base: str) -> tuple[str, DataFrame | None]:
    """The status that a table's load will have, and its seed as lines of JSON."""
    if table.get("seed_data") is not None:
        return "loaded", inline_lines(spark, table["seed_data"])
    path = table.get("seed_file")
    if path is None:
        return "no_seed", None
    try:
        return "loaded", spark.read.text(path if "://" in path or path.startswith("/") else f"{base.rstrip('/')}/{path}")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return "skipped", None
        raise


def deploy_datasets(spark: SparkSession, manifests: str | Sequence[Mapping], storage: str,
                    env: Mapping[str, str] | None = None, seeds: str | None = None) -> DataFrame:
    """Create and reload every table of the given manifests (a folder of them, or their contents).

    ``env`` resolves ``${VAR}`` in dataset names (default: the process environment), ``seeds`` is
    the folder that relative seed files start from (default: the folder of the manifests), and
    table contents go below ``storage``. Returns one row per table: dataset, table_name, status
    and rows_loaded. A table without a seed, or whose seed file is missing, is created if it is
    absent and otherwise left alone (``no_seed`` or ``skipped``, no row count). Fails with a
    LoadError before any table changes if a table has two seeds or is listed twice, a variable is
    unset, a stored table has other columns, or a seed's value is missing or of the wrong type.
    """
    base = seeds or (manifests if isinstance(manifests, str) else ".")
    listed = []
    for manifest in read_manifests(spark, manifests) if isinstance(manifests, str) else manifests:
        try:
            dataset = resolve_variables(str(manifest["dataset"]), os.environ if env is None else env)
        except KeyError as error:
            raise LoadError(f"{error.args[0]} is in the name of a dataset, but not set") from error
        listed += [(dataset, table, *_schema(table)) for table in manifest.get("tables") or []]
    names = [f"`{dataset}`.`{table['name']}`" for dataset, table, _, _ in listed]
    if len(set(names)) < len(names):
        raise LoadError(f"tables are listed twice: {sorted({n for n in names if names.count(n) > 1})}")
    for name, (_, table, schema, _) in zip(names, listed):
        if "seed_file" in table and "seed_data" in table:
            raise LoadError(f"table {name} has both a seed file and inline rows")
        if spark.catalog.tableExists(name) and [(f.name, f.dataType) for f in spark.table(name).schema] != [(f.name, f.dataType) for f in schema]:
            raise LoadError(f"table {name} is stored with other columns than its manifest declares")

    report, versions = [], {}
    for name, (dataset, table, schema, required) in zip(names, listed):
        status, lines = _seed_lines(spark, table, base)
        rows = None
        if lines is not None or not spark.catalog.tableExists(name):
            folder = new_version(storage, f"{dataset}/{table['name']}")
            seed = spark.createDataFrame([], schema) if lines is None else sound_records(lines, schema, required, name)
            try:
                seed.write.parquet(folder)
            except PySparkException as error:
                raise LoadError(f"the seed of {name} is not sound; no table was changed") from error
            versions[name] = folder
            rows = None if lines is None else spark.read.schema(schema).parquet(folder).count()
        report.append((dataset, table["name"], status, rows))
    for dataset in dict.fromkeys(dataset for dataset, *_ in listed):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{dataset}`")
    publish(spark, versions)
    return spark.createDataFrame(report, REPORT)
