"""From raw documents to packed training sequences, one corpus operator a stage.

Every stage but the last returns the columns of the documents it was given.  They travel as one
struct, so helper columns cannot clash with them, whatever their names.  All stages take
empty tables, null texts and ids, and repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm import decontaminate, language, packing, repeats, simhash
from silverline.llm.shared import only_last_kept, stored, table


def _restored(docs: DataFrame, **new: Column) -> list[Column]:
    """The columns of ``docs`` out of the struct ``doc``, some with new values."""
    return [(new[c] if c in new else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is recognised, and set ``lang`` to it.

    Documents without text or without a letter go.  Repeated rows are judged alike and all stay.
    Of languages with equal scores the first in the alphabet counts.
    """
    predicted = language.identify(docs, language.train(docs, F.lit(True)), whole_rows=True)
    return predicted.where(F.col("lang_pred") != language.UNKNOWN).select(*_restored(docs, lang=F.col("lang_pred")))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-copies: the one with the smallest id.

    Rows are told apart by a number of their own, as ids may repeat or be missing.  It is
    stored with them, so that it stays the same in every later step.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    groups = simhash.near_copies(rows.select(key.alias("doc_id"), F.col("doc.text").alias("text")), words=3, distance=3)
    copies = groups.where("doc_id <> component_id").select("doc_id.row")
    return rows.join(copies, "row", "left_anti").select(*_restored(docs))


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that earlier documents have too; texts left empty go.

    Documents without an id come last, in the order of a hash of their text.
    """
    late = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    rows = docs.select(F.coalesce("doc_id", late).alias("doc_id"), "text", others.alias("doc"))
    left = repeats.without_repeats(rows, length=50, carried=("doc",)).where(F.col("kept_text").rlike(r"\S"))
    return left.select(*_restored(docs, text=F.col("kept_text"), n_chars=F.length("kept_text").cast("long")))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, each judged by its own text, whatever its id."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = decontaminate.benchmark_matches(texts, table(spark, folder, "benchmark")).select(F.col("doc_id").alias("text_hash")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_hash"))
    return rows.join(leaks, "text_hash", "left_anti").select(*_restored(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents' pieces in sequences of 2048 tokens.

    Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    return packing.pack_documents(docs, capacity=2048)


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_near_copies),
    ("repeated_passages", new_passages),
    ("benchmark", without_benchmark),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of a folder; each reads what the last one wrote.

    Only the result stays on disk.
    """
    docs = table(spark, folder, "documents")
    with only_last_kept(spark):
        for name, stage in STAGES:
            with only_last_kept(spark):
                docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
