"""The operators applied to the tables of a folder, as functions of (spark, folder).

Models learn from labelled rows only; which rows are held out for measuring them follows
from a hash of the document number, so that it never changes. Tokenizer files are read from
the folder named by the environment variable TOKENIZER_DIR unless a path is given.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.byte_bpe import encode_and_decode, read_ranks
from ledgerlens.llm.embedding_dedup import near_duplicate_vectors
from ledgerlens.llm.exact_dedup import exact_duplicates
from ledgerlens.llm.jaccard_join import near_duplicate_groups
from ledgerlens.llm.language_id import excerpts, identify_languages
from ledgerlens.llm.packing import packed_documents
from ledgerlens.llm.personal_data import personal_spans
from ledgerlens.llm.repeated_passages import without_repeated_passages
from ledgerlens.llm.secrets import secret_spans
from ledgerlens.llm.token_alignment import alignment_scores
from ledgerlens.llm.toxicity import ToxicityModel
from ledgerlens.llm.web_archive import archived_payloads, read_archive, write_archive
from ledgerlens.session import checkpoint_root

TOXIC = 0.3  # a document with this score or more counts as toxic


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning: one part of ``parts``, by its number."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model learned from the labelled documents that are not held out."""
    known = labels.where(~held_out(4, 2) & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").alias("label"))
    return ToxicityModel(docs.select("doc_id", "text").join(known, "doc_id").select("text", "label"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document: doc_id, held_out, score, predicted."""
    docs = documents(spark, folder)
    model = toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return model.score(docs).select("doc_id", held_out(4, 2).alias("held_out"), "score",
                                    (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: sets of four-word shingles that are 85% alike."""
    found = near_duplicate_groups(documents(spark, folder), words=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score."""
    docs = documents(spark, folder)
    found = identify_languages(docs, excerpts(docs.where(~held_out(5, 0))))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses as passages of 200 bytes or more that also stand elsewhere."""
    return without_repeated_passages(documents(spark, folder), length=200)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The places of secrets in every document."""
    return secret_spans(documents(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The places of personal data in every document."""
    return personal_spans(documents(spark, folder))


def byte_tokens(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Every document encoded with a byte-level vocabulary and decoded again."""
    return encode_and_decode(documents(spark, folder), read_ranks(ranks or str(tokenizer_file("byte_bpe_multi_50k.tiktoken"))))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return exact_duplicates(documents(spark, folder)).drop("_row")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every embedding, within its label."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), threshold=0.93)


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4096 tokens."""
    file = Path(tokenizer) if tokenizer else tokenizer_file("word_bpe_49k.json")
    return packed_documents(documents(spark, folder), file.read_text("utf-8"), limit=4096)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary stand for each other in every document."""
    return alignment_scores(documents(spark, folder), tokenizer_file("byte_bpe_50k.json").read_text("utf-8"),
                            tokenizer_file("piece_bpe_32k.model").read_bytes())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a web archive in the shared checkpoint folder and read back."""
    path = f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    write_archive(pages, path)
    kind = pages.schema["page_id"].dataType
    found = archived_payloads(read_archive(spark, path))
    return found.select(F.col("record_key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast(kind).alias("refers_to"))
