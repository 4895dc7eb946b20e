"""Word passages that later documents repeat, found from fixed blocks of earlier ones.

Every document is cut into blocks of ``(size + 1) // 2`` words that do not overlap, so each
run of ``size`` words holds one whole block.  The blocks are the index; every rolling window
of a block's length probes it.  Around each hit, all runs of ``size`` words that contain it are
compared, which follows a hit to both sides as far as the texts agree: overlapping equal
runs make up a maximal repeat.

Hashes travel as packed arrays, one row per shard of the hash space and bucket of documents.
Shards and buckets grow in number, not in size, with the corpus.  A bucket sends each
repeated hash on once, so a passage in a third of all documents reaches its shard once per bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.llm.packed import by_part, pack, run_starts, unpack
from silverline.llm.shared import stored, text_sized_batches
from silverline.llm.wordhash import WORD_BYTE, text_batches, text_bytes, window_hashes, word_hashes, word_spans

#: Bytes of text in one bucket of documents, and behind the hashes of one shard.
PART_BYTES = 4 << 20

_PACKED = "shard int, keys binary, docs binary, places binary"
_FOUND = "bucket int, docs binary, places binary"


def _groups(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order by key, start of each key's group in it, each row's group, each group's smallest document."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(order))))
    return order, starts, group, np.minimum.reduceat(docs[order], starts) if len(starts) else docs[:0]


def _places_of_blocks(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose window equals a block of another document, and rows that tell others of it.

    A group of one document sends all its rows.  In a group of several, each row is a
    possible hit, and one row, at a block's own place if there is one, stands for all.
    """
    order, starts, group, low = _groups(keys, docs)
    if not len(starts):
        return order, order
    several = np.maximum.reduceat(docs[order], starts) != low
    aligned = places[order] % block == 0
    first = np.minimum.reduceat(np.where(aligned, np.arange(len(order)), len(order)), starts)
    heads = np.where(first < len(order), first, starts)
    return order[several[group]], np.concatenate([order[~several[group]], order[heads[several]]])


def _later_places(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose window also starts in a smaller document, and the rows of the smallest ones."""
    order, _, group, low = _groups(keys, docs)
    later = docs[order] != low[group]
    return order[later], order[~later]


def _send(keys, shards, docs, places, judge, block, parts, kind) -> Iterator[tuple]:  # type: ignore[no-untyped-def]
    """Packed rows of one bucket: what is settled inside it, and what other buckets must see."""
    found, told = judge(keys, docs, places, block)
    for bucket, rows in by_part((docs[found] % parts).astype(np.int32)):
        yield -1 - bucket, b"", pack(docs[found[rows]]), pack(places[found[rows]])
    told = np.sort(told)
    for shard, rows in by_part((shards[told] % np.uint64(parts)).astype(np.int32)):
        chosen = told[rows]
        yield shard, pack(keys[chosen].astype(kind)), pack(docs[chosen]), pack(places[chosen])


def _table(rows: list[tuple], schema: str) -> pa.Table:
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = [pa.int32(), *[pa.binary()] * (len(names) - 1)]
    return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names=names)


def _meet(packed: DataFrame, kind: type, keep, n_buckets: int) -> DataFrame:  # type: ignore[no-untyped-def]
    """Bring the rows of each shard together and return the places that ``keep`` chooses."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts = None, []
        for batch in batches:
            for shard, *row in zip(*(batch.column(c).to_pylist() for c in ("shard", "keys", "docs", "places")), strict=True):
                if shard < 0:
                    yield from _table([(-1 - shard, *row[1:])], _FOUND).to_batches()
                    continue
                if shard != now and parts:
                    yield from chosen(parts)
                    parts = []
                now = shard
                parts.append([unpack(x, k) for x, k in zip(row, (kind, np.int64, np.int32), strict=True)])
        if parts:
            yield from chosen(parts)

    def chosen(parts: list) -> Iterator[pa.RecordBatch]:
        keys, docs, places = (np.concatenate(x) for x in zip(*parts, strict=True))
        rows = keep(keys, docs, places)
        found = [(bucket, pack(docs[rows[i]]), pack(places[rows[i]])) for bucket, i in by_part((docs[rows] % n_buckets).astype(np.int32))]
        yield from _table(found, _FOUND).to_batches()

    return packed.repartition("shard").sortWithinPartitions("shard").mapInArrow(settle, _FOUND)


def _words(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word of some texts, its text's row, its place there, and the words from it on."""
    data, texts = text_bytes(column)
    starts, ends, first = word_spans(WORD_BYTE[data], texts)
    hashes = word_hashes(data, starts, ends)
    counts = np.diff(first).astype(np.int32)
    row = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    place = np.arange(len(starts), dtype=np.int32) - first[:-1].astype(np.int32)[row]
    return hashes, row, place, counts[row] - place


def _marked(found: pa.Table, ids: np.ndarray, row: np.ndarray) -> np.ndarray:
    """A flag per word: whether ``found`` names its place in its document."""
    marks = np.zeros(len(row) + 1, dtype=bool)
    if found.num_rows and len(row):
        docs = np.concatenate([unpack(x, np.int64) for x in found.column("docs").to_pylist()])
        places = np.concatenate([unpack(x, np.int32) for x in found.column("places").to_pylist()])
        counts = np.bincount(row, minlength=len(ids))
        first = np.cumsum(counts) - counts
        order = np.argsort(ids, kind="stable")
        # Rows that repeat an id are marked alike, as far as each text reaches.
        low, high = np.searchsorted(ids[order], docs), np.searchsorted(ids[order], docs, side="right")
        while (still := low < high).any():
            low, high, docs, places = low[still], high[still], docs[still], places[still]
            at = order[low]
            marks[np.where(places < counts[at], first[at] + places, len(row))] = True
            low = low + 1
    return marks[:-1]


def repeated_places(docs: DataFrame, size: int = 13) -> tuple[DataFrame, DataFrame]:
    """Texts dealt into buckets, and where a run of ``size`` words repeats a smaller ``doc_id``.

    The second frame has ``bucket`` and packed arrays ``docs`` and ``places`` (the run's first word).
    """
    spark, block = docs.sparkSession, (size + 1) // 2
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = n_bytes // PART_BYTES | 1

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_batches(batches, PART_BYTES):
            words, row, place, left = _words(part.column("text"))
            hashes = window_hashes(words, block)
            whole = np.flatnonzero(left[: len(hashes)] >= block)
            keys, ids = hashes[whole], part.column("doc_id").to_numpy()
            # Hits are compared as whole runs later, so the low 32 bits suffice to find them.
            yield from _table(list(_send(keys, keys >> np.uint64(32), ids[row[whole]], place[whole], _places_of_blocks, block, parts, np.uint32)), _PACKED).to_batches()

    def hits(keys: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
        order, starts, group, low = _groups(keys, ids)
        several = np.maximum.reduceat(ids[order], starts) != low
        aligned = np.logical_or.reduceat(places[order] % block == 0, starts)
        return order[(several & aligned)[group]]

    with text_sized_batches(spark):
        packed = texts.where("doc_id is not null and text is not null").mapInArrow(probe, _PACKED)
        anchors = stored(_meet(packed, np.uint32, hits, parts), "anchors")

    def extend(table: pa.Table, found: pa.Table) -> pa.Table:
        if not found.num_rows:
            return _table([], _PACKED)
        table = table.filter(table.column("doc_id").is_valid())
        ids = table.column("doc_id").to_numpy()
        words, row, place, left = _words(table.column("text"))
        before = np.concatenate([[0], np.cumsum(_marked(found, ids, row))])
        runs, heads = window_hashes(words, size), window_hashes(words, block)
        at = np.arange(len(runs))
        at = at[(left[: len(runs)] >= size) & (before[at + size - block + 1] > before[at])]
        # The shard comes from another hash, so equal runs agree in more than 64 bits.
        return _table(list(_send(runs[at], heads[at] >> np.uint64(7), ids[row[at]], place[at], _later_places, block, parts, np.uint64)), _PACKED)

    def later(keys: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
        return _later_places(keys, ids, places, block)[0]

    dealt = texts.withColumn("bucket", F.pmod(F.coalesce("doc_id", F.xxhash64("text")), F.lit(parts)).cast("int"))
    runs = dealt.groupBy("bucket").cogroup(anchors.groupBy("bucket")).applyInArrow(extend, _PACKED)
    return dealt, _meet(runs, np.uint64, later, parts)


def without_repeated_words(docs: DataFrame, size: int = 13, keep_text: bool = False) -> DataFrame:
    """Remove every word in a run of ``size`` words that a document with a smaller ``doc_id`` has too.

    Returns one row per document: ``doc_id`` (long), ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words,
    joined by one space), ``spans`` (start and length, in words, of each maximal repeat) and, with ``keep_text``,
    ``kept_text``.  Words are runs without ASCII white space, compared as they are.  Runs are judged on the texts as given and
    never cross documents.  A null text has no words.  Rows without a ``doc_id`` stay whole
    and take nothing from others; rows that repeat one count as one document.  Other columns are ignored.
    """
    texts, repeats = repeated_places(docs, size)
    span = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("n_words", T.IntegerType())]))
    schema = T.StructType(
        [T.StructField(c, T.LongType()) for c in ("doc_id", "n_words", "n_removed")]
        + [T.StructField("kept_sha256", T.StringType()), T.StructField("spans", span)]
        + [T.StructField("kept_text", T.StringType())] * keep_text
    )
    pair = pa.list_(pa.struct([("start", pa.int32()), ("n_words", pa.int32())]))

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        ids = table.column("doc_id").fill_null(-1).to_numpy()
        column = table.column("text")
        words = [(text.as_py() or "").encode().split() for text in column]
        counts = np.array([len(w) for w in words], dtype=np.int64)
        row = np.repeat(np.arange(len(counts)), counts)
        edge = np.zeros(len(row) + size + 1, dtype=np.int64)
        if found.num_rows:
            named = table.column("doc_id").is_valid().to_numpy()
            starts = np.flatnonzero(_marked(found, ids, row) & named[row])
            edge[starts] += 1
            edge[starts + size] -= 1
        gone = np.cumsum(edge)[: len(row)] > 0
        firsts, out = np.cumsum(counts) - counts, []
        for first, mine in zip(firsts.tolist(), words, strict=True):
            lost = gone[first : first + len(mine)]
            spans = []
            if lost.any():
                turns = np.flatnonzero(np.diff(np.concatenate([[False], lost, [False]])))
                spans = [{"start": a, "n_words": b - a} for a, b in zip(turns[::2].tolist(), turns[1::2].tolist(), strict=True)]
            kept = b" ".join(compress(mine, ~lost) if spans else mine)
            out.append((len(mine), int(lost.sum()), hashlib.sha256(kept).hexdigest(), spans, *[kept.decode()] * keep_text))
        kinds = (pa.int64(), pa.int64(), pa.string(), pair, *[pa.string()] * keep_text)
        return pa.table([table.column("doc_id"), *(pa.array([r[i] for r in out], k) for i, k in enumerate(kinds))], names=schema.names)

    return texts.groupBy("bucket").cogroup(repeats.groupBy("bucket")).applyInArrow(remove, schema)
