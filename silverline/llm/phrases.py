"""Phrases whose words stand together more often than their parts suggest, per language.

Batches of texts of one language are indexed by word: an FM-index holds, for all places sorted by the
words that follow, the word before each.  An interval of it stands for a phrase and its width for the count.
Sorting by the next ``longest`` words is enough, since no longer phrase is looked up.
Intervals grow to the left by the word before and are read to the right by the same
index, so a longer phrase is only counted if every pair of words in it is frequent in the
whole corpus.  Counts of all indexes are summed by phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.packed import by_part, pack, run_starts, unpack
from silverline.llm.shared import stored, text_sized_batches
from silverline.llm.wordhash import all_bytes_but, mix, text_batches, text_bytes, word_hashes, word_spans

#: Bytes of text that one batch of indexes covers.
INDEX_BYTES = 5 << 20

#: Language of texts that have none.
UNKNOWN = "und"

_BREAKS = b".,;:!?\n\v\f\r"
_WORD_BYTE = all_bytes_but(_BREAKS + b" \t")
_BREAK_BYTE = ~all_bytes_but(_BREAKS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_INDEX = "index_id long, lang string, n_words long, words binary, hashes binary, before binary"
_COUNTS = "shard int, index_id long, keys binary, counts binary"
_FREQUENT = "index_id long, keys binary, totals binary, spell binary"
_SPELLED = "shard int, lang string, keys binary, counts binary, phrases binary"


def words_before(symbols: np.ndarray, longest: int) -> np.ndarray:
    """For every place in order of the ``longest`` symbols from it on: the symbol before it."""
    rank, step = symbols.astype(np.int64), 1
    while step < longest:
        after = np.append(rank[step:], np.zeros(step, dtype=np.int64))
        pair = rank * (int(rank.max(initial=0)) + 1) + after
        order = np.argsort(pair, kind="stable")
        new = np.zeros(len(pair), dtype=np.int64)
        new[run_starts(pair[order])] = 1
        rank = np.empty_like(new)
        rank[order] = np.cumsum(new) - 1
        step *= 2
    return np.roll(symbols, 1)[np.argsort(rank, kind="stable")]


def _numbered(new: np.ndarray, rows: int) -> np.ndarray:
    """The number of each row's interval, from where new ones begin after the first row."""
    return np.cumsum(np.append(False, new), dtype=np.int32)[:rows]


class PhraseIntervals:
    """Intervals of an FM-index, one level of phrase length at a time.

    Symbol 0 ends a piece of text and is part of no phrase.
    """

    def __init__(self, before: np.ndarray, hashes: np.ndarray) -> None:
        #: The row of the place one word to the right, for every row.
        self.right = np.argsort(before, kind="stable").astype(np.int32)
        self.first = before[self.right]
        self.keys = hashes[self.first]
        self.group = _numbered(self.first[1:] != self.first[:-1], len(before))
        self.whole = self.first != 0
        self._word_keys, self._word_whole = self.keys, self.whole

    def extend_left(self) -> None:
        """Put one more word before every phrase."""
        inner = self.group[self.right]
        new = (self.first[1:] != self.first[:-1]) | (inner[1:] != inner[:-1])
        self.keys = mix(self._word_keys * np.uint64(3) + self.keys[self.right])
        self.whole = self._word_whole & self.whole[self.right]
        self.group = _numbered(new, len(inner))

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """One row of each interval of a whole phrase, and the interval's width."""
        starts = run_starts(self.group)
        widths = np.diff(np.append(starts, len(self.group)))
        kept = self.whole[starts]
        return starts[kept], widths[kept]


def _indexes(part: pa.Table, first_id: int, longest: int) -> Iterator[tuple]:
    """One index for each language in some texts."""
    data, texts = text_bytes(part.column("text"))
    data = _LOWER[data]
    starts, ends, first = word_spans(_WORD_BYTE[data], texts)
    hashes = word_hashes(data, starts, ends)
    breaks = np.append(0, np.cumsum(_BREAK_BYTE[data]))[starts]
    row = np.repeat(np.arange(len(first) - 1, dtype=np.int32), np.diff(first))
    langs = part.column("lang").combine_chunks().dictionary_encode()
    of_word = langs.indices.to_numpy(zero_copy_only=False)[row]
    for number, (lang, mine) in enumerate(by_part(of_word)):
        known, at, symbols = np.unique(hashes[mine], return_index=True, return_inverse=True)
        piece_ends = np.append((breaks[mine][1:] != breaks[mine][:-1]) | (row[mine][1:] != row[mine][:-1]), True)
        sequence = np.insert(symbols + 1, np.flatnonzero(piece_ends) + 1, 0)
        words = b"\n".join(data[starts[i] : ends[i]].tobytes() for i in mine[at])
        before = words_before(sequence, longest).astype(np.int32)
        yield first_id + number, langs.dictionary[lang].as_py(), len(mine), words, pack(known), pack(before)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [c.split() for c in schema.split(", ")]
    return pa.table([pa.array([row[i] for row in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)], names=[name for name, _ in fields])


def _opened(words: bytes, hashes: bytes, before: bytes) -> tuple[PhraseIntervals, np.ndarray]:
    known = np.append(np.uint64(0), unpack(hashes, np.uint64))
    return PhraseIntervals(unpack(before, np.int32), known), np.array([b"", *words.split(b"\n")], dtype=object)


def _sorted_sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return order, starts, np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


def phrase_counts(docs: DataFrame, longest: int = 4, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times, and all words per language.

    Returns ``lang``, ``phrase`` and ``n``, and ``lang`` and ``n_words``.  Words are lower-cased (A-Z only) and split at
    spaces, tabs and punctuation; a phrase never crosses punctuation or a line break.
    """
    spark = docs.sparkSession
    texts = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang")).where("text is not null")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in text_batches(batches, INDEX_BYTES):
            for row in _indexes(part, number, longest):
                yield from _table([row], _INDEX).to_batches()
                number = row[0] + 1

    with text_sized_batches(spark):
        indexes = stored(texts.mapInArrow(index, _INDEX), "phrase-indexes")
    shards = (indexes.agg(F.sum("n_words")).first()[0] or 0) // 1_000_000 + 1

    def shard_of(keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(20)) % np.uint64(shards)).astype(np.int32)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index_id, words, hashes, before, lang in zip(*(batch.column(c).to_pylist() for c in ("index_id", "words", "hashes", "before", "lang")), strict=True):
                intervals, _ = _opened(words, hashes, before)
                seed = _seed(lang)
                found = []
                for _ in range(2):
                    rows, widths = intervals.counted()
                    found.append((mix(intervals.keys[rows] ^ seed), widths.astype(np.int32)))
                    intervals.extend_left()
                keys, counts = (np.concatenate(x) for x in zip(*found, strict=True))
                yield from _table([(shard, index_id, pack(keys[i]), pack(counts[i])) for shard, i in by_part(shard_of(keys))], _COUNTS).to_batches()

    def sum_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _by_shard(batches, ("shard",)):
            sizes = [len(p[2]) // 8 for p in parts]
            keys = np.concatenate([unpack(p[2], np.uint64) for p in parts])
            order, starts, totals = _sorted_sums(keys, np.concatenate([unpack(p[3], np.int32) for p in parts]).astype(np.int64))
            total = np.zeros(len(keys), dtype=np.int64)
            total[order] = np.repeat(totals, np.diff(np.append(starts, len(keys))))
            spell = np.zeros(len(keys), dtype=np.uint8)
            spell[order[starts]] = 1
            edge = np.cumsum([0, *sizes])
            out = []
            for part, a, b in zip(parts, edge[:-1], edge[1:], strict=True):
                some = np.flatnonzero(total[a:b] >= least) + a
                out.append((part[1], pack(keys[some]), pack(total[some]), pack(spell[some])))
            yield from _table(out, _FREQUENT).to_batches()

    def count_longer(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, lang, _, words, hashes, before = (c.to_pylist()[0] for c in table.columns)
        intervals, names = _opened(words, hashes, before)
        keys, totals, spell = (np.concatenate([unpack(x, k) for x in answers.column(c).to_pylist()]) for c, k in (("keys", np.uint64), ("totals", np.int64), ("spell", np.uint8)))
        order = np.argsort(keys)
        keys, totals, spell = keys[order], totals[order], spell[order]
        out, seed = [], _seed(lang)
        walk, place = [], np.arange(len(intervals.right), dtype=np.int32)
        for size in range(1, longest + 1):
            walk.append(intervals.first[place])
            place = intervals.right[place]
            rows, widths = intervals.counted()
            own = mix(intervals.keys[rows] ^ seed)
            if size <= 2:
                at = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
                known = keys[at] == own if len(keys) else np.zeros(len(own), dtype=bool)
                told = known & (spell[at] == 1) if len(keys) else known
                out.append((-1, lang, b"", pack(totals[at[told]]), _phrases(names, walk, rows[told])))
                if size == 2:
                    frequent = np.zeros(intervals.group[-1] + 1 if len(intervals.group) else 0, dtype=bool)
                    frequent[intervals.group[rows[known]]] = True
                    pairs = frequent[intervals.group]
                    intervals.whole = intervals.whole & pairs
            else:
                counts = widths.astype(np.int32)
                for shard, i in by_part(shard_of(own)):
                    out.append((shard, lang, pack(own[i]), pack(counts[i]), _phrases(names, walk, rows[i])))
            if size < longest:
                intervals.extend_left()
            if size >= 2:
                # What follows the new word is frequent already; so must be what begins with it.
                intervals.whole = intervals.whole & pairs
        return _table(out, _SPELLED)

    def sum_longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _by_shard(batches, ("shard", "lang")):
            if parts[0][0] < 0:
                for part in parts:
                    yield from spelled(part[1], part[4].split(b"\n"), unpack(part[3], np.int64))
                continue
            keys = [unpack(p[2], np.uint64) for p in parts]
            order, starts, totals = _sorted_sums(np.concatenate(keys), np.concatenate([unpack(p[3], np.int32) for p in parts]).astype(np.int64))
            rows = order[starts[totals >= least]]
            totals = totals[totals >= least][np.argsort(rows)]
            edge, names = 0, []
            for part, own in zip(parts, keys, strict=True):
                names += _lines(part[4], np.sort(rows[(rows >= edge) & (rows < edge + len(own))]) - edge)
                edge += len(own)
            yield from spelled(parts[0][1], names, totals)

    def spelled(lang: str, names: list[bytes], totals: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(totals):
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(totals)), pa.array([n.decode() for n in names]), pa.array(totals)], names=["lang", "phrase", "n"])

    pairs = indexes.mapInArrow(count_pairs, _COUNTS).repartition("shard").sortWithinPartitions("shard").mapInArrow(sum_pairs, _FREQUENT)
    pairs = stored(pairs, "frequent-pairs")
    longer = indexes.groupBy("index_id").cogroup(pairs.groupBy("index_id")).applyInArrow(count_longer, _SPELLED)
    summed = longer.repartition("shard", "lang").sortWithinPartitions("shard", "lang").mapInArrow(sum_longer, "lang string, phrase string, n long")
    return stored(summed, "phrases"), indexes.groupBy("lang").agg(F.sum("n_words").alias("n_words"))


def _seed(lang: str) -> np.uint64:
    """A hash that tells phrases of one language from equal ones of others.

    The space in front tells it from the hash of any word: texts contain the names of languages too.
    """
    data = np.frombuffer(f" {lang}".encode(), dtype=np.uint8)
    return word_hashes(data, np.array([0]), np.array([len(data)]))[0]


def _phrases(names: np.ndarray, walk: list[np.ndarray], rows: np.ndarray) -> bytes:
    return b"\n".join(map(b" ".join, zip(*(names[symbols[rows]].tolist() for symbols in walk), strict=True)))


def _lines(text: bytes, numbers: np.ndarray) -> list[bytes]:
    """Some lines of a text, by number."""
    breaks = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 10)
    starts, ends = np.append(0, breaks + 1)[numbers], np.append(breaks, len(text))[numbers]
    return [text[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def _by_shard(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[list[tuple]]:
    """Rows with equal keys, which follow each other."""
    now, parts = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[: len(keys)] != now and parts:
                yield parts
                parts = []
            now = row[: len(keys)]
            parts.append(row)
    if parts:
        yield parts


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words per language, by how firmly their words belong together.

    A phrase is cut where it holds together least: its ``score`` is its count ``a`` against the mean count of both
    parts (``l``, ``r``), in millionths.  Phrases that mostly occur within a longer one are left out.  Returns ``lang``
    (``und`` for null), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.  Ties go to the
    larger count, then to the phrase that comes first.  Null texts are empty, repeated rows count
    again, and an empty table has no phrases.
    """
    counts, totals = phrase_counts(docs, longest, least)
    words = F.split("phrase", " ")
    several = counts.withColumns({"words": words, "size": F.size(words)}).where("size > 1")
    inner = several.select("lang", "n", F.explode(F.array(F.expr("slice(words, 1, size - 1)"), F.expr("slice(words, 2, size - 1)"))).alias("part")).where(F.size("part") > 1)
    longer = inner.groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("n").alias("inside"))
    cuts = several.select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.expr("slice(words, 1, k)"), " ").alias("left"), F.array_join(F.expr("slice(words, k + 1, size - k)"), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Decimals, since the product may need more than 64 bits.
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div cast(l + r as decimal(20,0))")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    free = weakest.join(longer, ["lang", "phrase"], "left").where("inside is null or 100 * inside < 80 * a")
    ranked = free.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")
