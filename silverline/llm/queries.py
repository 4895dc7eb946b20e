"""Corpus jobs over a folder of tables, each applying one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm import anchors, decontaminate, html_text, language, packing, phrases, repeats, simhash, tokens, vectors
from silverline.llm.shared import table
from silverline.sources.locations import new_run_dir


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and return what the files hold, per document."""
    path = new_run_dir(spark, "token-files")
    tokens.write_token_files(table(spark, folder, "documents"), path)
    return tokens.token_checksums(tokens.read_token_files(spark, path))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), capacity=2048)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    return simhash.near_copies(table(spark, folder, "documents"), words=3, distance=3)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from training."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predicted = language.identify(docs, language.train(docs, ~held_out))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    return repeats.without_repeats(table(spark, folder, "documents"), length=50)


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links, groups and representatives of near-duplicate embeddings."""
    return vectors.near_vectors(table(spark, folder, "embeddings"), similarity=0.95)


def repeated_word_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 13 words that earlier documents have."""
    return anchors.without_repeated_words(table(spark, folder, "documents"), size=13)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest phrases of every language."""
    return phrases.collocations(table(spark, folder, "documents"))
