"""Stored tables whose contents change all at once.

New contents are written to a folder of their own and finished there. Only then does the
catalogue table point at that folder, so a reader sees the old rows or the new ones, and a
job that fails half-way has changed nothing. Old folders are left to running readers; delete
them by the age that your storage keeps.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def new_version(storage: str, name: str) -> str:
    """A folder below ``storage`` that no other run writes to."""
    return f"{storage.rstrip('/')}/{name}/version-{uuid.uuid4().hex}"


def location(spark: SparkSession, table: str) -> str:
    """The folder that a catalogue table reads."""
    return next(r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect() if r["col_name"] == "Location")


def _point(spark: SparkSession, table: str, folder: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def publish(spark: SparkSession, versions: Mapping[str, str]) -> None:
    """Make each catalogue table read its new folder of Parquet files; a missing table is created.

    If one of them fails, those already switched read their old folders again.
    """
    before: dict[str, str] = {}
    try:
        for table, folder in versions.items():
            if spark.catalog.tableExists(table):
                before[table] = location(spark, table)
                _point(spark, table, folder)
            else:
                spark.catalog.createTable(table, path=folder, source="parquet", schema=spark.read.parquet(folder).schema)
    except Exception:
        for table, folder in before.items():
            _point(spark, table, folder)
        raise


def replace_table(spark: SparkSession, table: str, rows: DataFrame, storage: str) -> DataFrame:
    """Replace the contents of one catalogue table, from which ``rows`` may be read; returns the table."""
    folder = new_version(storage, table)
    rows.write.parquet(folder)
    publish(spark, {table: folder})
    return spark.table(table)
