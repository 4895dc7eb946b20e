"""Spelling variants: words one edit apart, grouped under the most frequent form.

Two words within one edit share at least one of two bigrams that don't overlap, since one edit
cannot break both.  Every word picks two such pivots among its rarest bigrams.  Of two near words, the
one whose rare bigrams end earlier in the order of rarity has a pivot among the other's rare
bigrams.  A surviving pivot has the edit wholly before or wholly behind it, so the words agree
from their start through the pivot, or from the pivot to their end; this fixes its position too.
Where that part is short, they must also agree in half of the rest.

Every join here sorts and merges.  Both sides grow with the vocabulary, and a word has many more keys than
Spark can foresee, so it would take the keys for a small table and gather them on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.packed import run_starts
from silverline.llm.shared import stored, text_sized_batches
from silverline.llm.wordhash import all_bytes_but, text_batches, text_bytes, word_hashes, word_spans

#: Bytes of text whose words are counted together before any shuffle.
BATCH_BYTES = 6 << 20

#: Characters in which two words must agree beside a pivot before they are compared.
LONG = 6

_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_LETTER_BYTE = ~all_bytes_but(_LETTERS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: First UTF-8 byte of the characters from U+00C0 to U+00FF; the second one never stands alone.
_ACCENTED = 0xC3


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs in all texts, A-Z lower-cased.

    Letters are A-Z, a-z and the characters from U+00C0 to U+00FF.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_batches(batches, BATCH_BYTES):
            data, texts = text_bytes(part.column("text"))
            data = _LOWER[data]
            accented = data == _ACCENTED
            inside = _LETTER_BYTE[data] | accented
            inside[1:] |= accented[:-1]
            starts, ends, _ = word_spans(inside, texts)
            hashes = word_hashes(data, starts, ends)
            order = np.argsort(hashes, kind="stable")
            first = run_starts(hashes[order])
            at, counts = order[first], np.diff(np.append(first, len(order)))
            whole = data.tobytes()
            words = [whole[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], names=["word", "n"])

    texts = docs.select("text").where("text is not null")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pivots(ranks: list[int]) -> tuple[int, int]:
    """Places of the two bigrams that don't overlap and are rarest together.

    ``ranks`` holds each bigram's frequency, or a large number for those not to be picked.
    """
    best, least, lowest = (0, 2), None, 0
    for place in range(2, len(ranks)):
        if ranks[place - 2] < ranks[lowest]:
            lowest = place - 2
        cost = ranks[lowest] + ranks[place]
        if least is None or cost < least:
            best, least = (lowest, place), cost
    return best


def agreements(word: str, shared: int, lengths: set[int]) -> set[str]:
    """What one edit leaves of a word that agrees with another in its first ``shared`` characters.

    The edit lies in the rest.  Many words begin alike, so a short start is not enough: the edit is in one
    half of the rest, and the words agree in the other half too.  ``lengths`` are the possible
    lengths of the word whose rest is halved.
    """
    if shared >= LONG:
        return {word[:shared]}
    found = set()
    for length in lengths:
        tail = (length - shared) // 2
        found.add(word[:shared] + "\0" + word[len(word) - tail :])
        if tail:
            found.add(word[: length - tail])
    return found


def near_words(counts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of words one inserted, deleted or replaced character apart, in both orders.

    Words need three bigrams, i.e. four characters; shorter ones are left out.
    """
    words = counts.select("word").where(F.length("word") > 3)
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2))).alias("gram"))
    # The square of the alphabet bounds this list, whatever the number of words.
    known = grams.groupBy("gram").count().orderBy("count", "gram").collect()
    rank_of = {row["gram"]: rank for rank, row in enumerate(known)}
    total = {row["gram"]: row["count"] for row in known}
    never = sum(total.values()) + 1

    def keys(batches: Iterator[pa.RecordBatch], probe: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch.column("word").to_pylist():
                own = [word[i : i + 2] for i in range(len(word) - 1)]
                ranks = [rank_of[g] for g in own]
                last, size = sorted(ranks)[2], len(word)
                places = [place for place, rank in enumerate(ranks) if rank <= last]
                if probe:
                    places = pivots([total[g] if rank <= last else never for g, rank in zip(own, ranks, strict=True)])
                lengths = {size} if probe else {size - 1, size, size + 1}
                found = {"<" + key for place in places for key in agreements(word, place + 2, lengths)}
                found |= {">" + key for place in places for key in agreements(word[::-1], size - place, lengths)}
                rows.extend((key, word, last) for key in found)
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "word", "last"])

    schema = "key string, word string, last int"
    key = F.xxhash64("key").alias("key")
    probes = words.mapInArrow(lambda b: keys(b, True), schema).select(key, F.col("word").alias("a"), F.col("last").alias("last_a"))
    index = words.mapInArrow(lambda b: keys(b, False), schema).select(key, F.col("word").alias("b"), "last")
    met = probes.join(index.hint("merge"), "key").where("last_a <= last and a <> b and abs(length(a) - length(b)) <= 1")
    near = met.where(F.levenshtein("a", "b", 1) == 1)
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return near.select(F.inline(both)).distinct()


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Words of at least ``shortest`` letters and ``least`` occurrences with the form they vary.

    Returns ``word``, ``form`` (the most frequent word one edit away if it occurs at least twice as often, else null; ties go
    to the first in code-point order), ``root`` (where following the forms ends), ``n``, ``n_near`` (words
    one edit away) and ``form_n``.  Null texts are empty, repeated rows count again, and an empty table has no words.
    ``shortest`` must be 4 or more.
    """
    with text_sized_batches(docs.sparkSession):
        counts = stored(word_counts(docs).where((F.length("word") >= shortest) & (F.col("n") >= least)), "word-counts")
    near = near_words(counts).join(counts.select(F.col("word").alias("b"), F.col("n").alias("n_b")).hint("merge"), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("n_b"), "b")).alias("best"))
    best = best.select("word", "n_near", F.col("best.b").alias("near"), (-F.col("best.col1")).alias("near_n"))
    forms = counts.join(best.hint("merge"), "word", "left").withColumn("varies", F.coalesce(F.col("near_n") >= 2 * F.col("n"), F.lit(False)))
    forms = stored(
        forms.select("word", F.when(F.col("varies"), F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("varies"), F.col("near_n")).alias("form_n")),
        "word-forms",
    )
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    # Each step doubles the count at least, so six doublings of the path reach the end of any.
    for _ in range(6):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            break
    return forms.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
