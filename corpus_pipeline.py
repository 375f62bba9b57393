"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on all that its predecessor kept; what it
returns is written as Parquet and read again as the next one's ``docs``. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.exact_dedup import drop_exact_duplicates
from ledgerlens.llm.jaccard_join import drop_near_duplicates
from ledgerlens.llm.packing import packed_documents
from ledgerlens.llm.queries import TOXIC, tokenizer_file, toxicity_model
from ledgerlens.llm.secrets import without_secrets
from ledgerlens.session import checkpoint_root


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    return toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet")).keep_below(docs, TOXIC)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the fullest document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar texts: five-word shingles, 80% alike."""
    return drop_near_duplicates(docs, words=5, percent=80)


def secrets_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut secrets out of the texts; every document stays."""
    return without_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    return packed_documents(docs, tokenizer_file("word_bpe_49k.json").read_text("utf-8"), limit=4096)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("secrets", secrets_removed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; the tables between them go to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    target = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
