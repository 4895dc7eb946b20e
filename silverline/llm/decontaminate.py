"""Benchmark items that documents contain, found by size-partitioned MinHash sketches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.shared import stored


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str, size: int, join: bool) -> Column:
    """Each run of ``size`` words as text or as a hash; all words if there are fewer."""
    def shingle(word: Column, at: Column) -> Column:
        run = [word, *(F.get(F.col(words), at + i) for i in range(1, size))]
        return F.concat_ws(" ", *run) if join else F.xxhash64(*run)

    return F.slice(F.transform(words, shingle), F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(1)))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, words: int = 5, containment: float = 0.8) -> DataFrame:
    """Pairs of documents and benchmark items that they contain.

    Returns ``doc_id``, ``item_id`` and ``contained``, the share of the item's distinct word
    shingles that the document holds, wherever it is at least ``containment``.

    An item's MinHash sketch is its smallest shingle hashes: as many as make it certain
    that a document with the wanted share holds one of them.  Items are partitioned by size,
    since the sketches of short ones reach up to larger hashes.  Each partition has a bound of its own, below
    which documents keep their hashes for it, so a short item is found in a very long document
    and long items need few of its hashes.  Candidates are then verified on the shingles themselves.

    Texts are compared without case and punctuation.  Items of fewer than
    ``words`` words are looked for as runs of their own length.  Items and documents
    without words or without an id give no pairs; repeated rows count once.
    """
    items = benchmark.where("item_id is not null").select("item_id", _words("text").alias("words")).where(F.size("words") > 0)
    run = F.least(F.size("words"), F.lit(words))
    sizes = sorted(r[0] for r in items.select(run).distinct().collect()) or [words]
    return reduce(DataFrame.union, [_matches(docs, items.where(run == size), size, containment) for size in sizes])


def _matches(docs: DataFrame, items: DataFrame, words: int, containment: float) -> DataFrame:
    """``benchmark_matches`` for items of at least ``words`` words."""
    hashed = items.select("item_id", F.explode(F.array_distinct(_shingles("words", words, join=False))).alias("hash"))
    ranked = hashed.select(
        "item_id",
        "hash",
        F.row_number().over(Window.partitionBy("item_id").orderBy("hash")).alias("place"),
        F.count("*").over(Window.partitionBy("item_id")).alias("n"),
    )
    sketch = ranked.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * containment - 1e-9) + 1)
    sketch = stored(sketch.select("item_id", "hash", F.floor(F.log2("n")).cast("int").alias("size_class")), "item-sketches")
    # One bound for each power of two of an item's shingles.
    bounds = dict(map(tuple, sketch.groupBy("size_class").agg(F.max("hash")).collect()))

    texts = docs.where("doc_id is not null").select("doc_id", _words("text").alias("words")).where(F.size("words") > 0)
    hashes = texts.select("doc_id", _shingles("words", words, join=False).alias("hashes"))

    def up_to(bound: int | None) -> Column:
        return F.filter("hashes", lambda h: h <= F.lit(bound).cast("long"))

    below = [F.struct(F.lit(size).alias("size_class"), up_to(bound).alias("kept")) for size, bound in (bounds or {0: None}).items()]
    kept = hashes.select("doc_id", F.inline(F.array(*below))).select("doc_id", "size_class", F.explode("kept").alias("hash"))
    candidates = kept.join(sketch, ["size_class", "hash"]).select("doc_id", "item_id").distinct()

    found = docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", _words("text").alias("words"))
    held = found.select("doc_id", F.explode(F.array_distinct(_shingles("words", words, join=True))).alias("shingle"))
    wanted = items.select("item_id", F.array_distinct(_shingles("words", words, join=True)).alias("all"))
    wanted = wanted.select("item_id", F.size("all").alias("n"), F.explode("all").alias("shingle")).distinct()
    shares = held.join(wanted, "shingle").groupBy("doc_id", "item_id").agg((F.count_distinct("shingle") / F.max("n")).alias("contained"))
    return shares.where(F.col("contained") >= containment)
