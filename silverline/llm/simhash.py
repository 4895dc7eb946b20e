"""Near-copies by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.llm.shared import components, stored, with_short_batches

BITS = 64

#: Shuffling one probe row costs about as much as comparing this many fingerprints.
PROBE_COST = 200

#: Groups up to this size are compared pair by pair, larger ones by growing clusters.
SMALL_GROUP = 16


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``fp``, the 64-bit SimHash of the word shingles of each whole text.

    A-Z are lower-cased and words are runs without ASCII white space.  A text with fewer
    than ``words`` words is one shingle; a null text or one without words has
    fingerprint 0.  A bit is set if more than half of the shingle hashes have it.
    """
    with_short_batches(docs.sparkSession)
    schema = T.StructType([docs.schema["doc_id"], T.StructField("fp", T.LongType())])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            prints = np.zeros(batch.num_rows, dtype=np.uint64)
            for row, text in enumerate(batch.column("text")):
                parts = (text.as_py() or "").encode().lower().split()
                if parts:
                    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
                    hashes = np.array([xxh64_intdigest(s, seed) for s in shingles], dtype=">u8")
                    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
                    counts = bits.sum(axis=0, dtype=np.int64)
                    prints[row] = np.packbits(2 * counts > len(hashes)).view(">u8")[0]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bits set, for each pair of bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column("fp").to_numpy().astype(">i8")
            bits = np.unpackbits(values.view(np.uint8)).reshape(-1, BITS).astype(np.float32)
            both += np.vstack([bits.T @ bits])
            yield pa.RecordBatch.from_arrays([pa.array([-1]), pa.array([float(len(values))])], names=["cell", "n"])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(both.ravel())], names=["cell", "n"])

    cells = prints.select("fp").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect()
    values = dict(map(tuple, cells))
    return int(values.get(-1, 0)), np.array([values.get(i, 0.0) for i in range(BITS * BITS)]).reshape(BITS, BITS)


def correlated_groups(total: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups of equal size that hold correlated bits together."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for part in range(parts):
        group = [left.pop(0)]
        while len(group) < BITS * (part + 1) // parts - BITS * part // parts:
            group.append(left.pop(int(np.argmax(related[np.ix_(left, group)].sum(axis=1)))))
        groups.append(sorted(group))
    return groups


def allocate(total: int, both: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Thresholds per group with the least estimated cost, by dynamic programming.

    If two fingerprints differ in at most ``distance`` bits and the thresholds plus one add
    up to ``distance + 1``, some group differs in no more bits than its threshold; -1
    leaves a group out.  The cost of a threshold is the number of probe rows and of pairs
    expected to agree that closely, from each bit's share of ones.
    """
    share = np.diag(both) / max(total, 1)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        exactly = np.array([1.0])
        for bit in group:
            differ = 2 * share[bit] * (1 - share[bit])
            exactly = np.convolve(exactly, [1 - differ, differ])
        costs = [0.0]
        for t in range(distance + 1):
            probes = total * sum(comb(len(group), i) for i in range(t + 1))
            costs.append(PROBE_COST * probes + total**2 / 2 * exactly[: t + 1].sum() * sum(comb(len(group), i) for i in range(t + 1)) ** 0.5)
        options: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for units in range(distance + 2 - spent):
                option = (cost + costs[units], [*chosen, units - 1])
                if spent + units not in options or option < options[spent + units]:
                    options[spent + units] = option
        best = options
    return best[distance + 1]


def _compress(values: np.ndarray, group: list[int]) -> np.ndarray:
    """The bits of ``group`` (0 is the highest) as a number."""
    out = np.zeros(len(values), dtype=np.uint64)
    for bit in group:
        out = (out << np.uint64(1)) | ((values >> np.uint64(BITS - 1 - bit)) & np.uint64(1))
    return out


def _near(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all values within ``distance`` of each other, directly or by steps."""
    a, b, left = [], [], values
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            value = queue.pop()
            close = np.bitwise_count(left ^ value) <= distance
            if close.any():
                found = left[close]
                a.append(np.full(len(found), value))
                b.append(found)
                queue.extend(found)
                left = left[~close]
    return (np.concatenate(a), np.concatenate(b)) if a else (values[:0], values[:0])


def close_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints ``fp`` at most ``distance`` bits apart.

    Not every close pair is returned, but enough to connect all that are linked directly
    or by steps, so a large group of near-copies gives links in proportion to its size.
    """
    total, both = bit_statistics(prints)
    plans = []
    for parts in range(1, distance + 2):
        groups = correlated_groups(total, both, parts)
        cost, thresholds = allocate(total, both, groups, distance)
        plans.append((cost, thresholds, groups))
    _, thresholds, groups = min(plans)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fp").to_numpy().view(np.uint64)
            for number, (group, threshold) in enumerate(zip(groups, thresholds, strict=True)):
                if threshold < 0:
                    continue
                own = _compress(values, group)
                masks = np.array([m for m in _masks(len(group), threshold)], dtype=np.uint64)
                for mask in masks:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), number, dtype=np.int32)), pa.array((own ^ mask).view(np.int64)), pa.array(values.view(np.int64))],
                        names=["part", "value", "fp"],
                    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros((0, 2), dtype=np.int64), np.zeros(0, dtype=np.uint64)
        for batch in batches:
            new = np.column_stack([batch.column("part").to_numpy().astype(np.int64), batch.column("value").to_numpy()])
            keys, values = np.vstack([keys, new]), np.concatenate([values, batch.column("fp").to_numpy().view(np.uint64)])
            last = np.flatnonzero((keys[:-1] != keys[1:]).any(axis=1))
            if len(last):
                whole = last[-1] + 1
                yield links(keys[:whole], values[:whole])
                keys, values = keys[whole:], values[whole:]
        yield links(keys, values)

    def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        edge = np.flatnonzero((keys[:-1] != keys[1:]).any(axis=1)) + 1
        starts = np.concatenate([[0], edge]).astype(np.int64)
        sizes = np.diff(np.concatenate([starts, [len(values)]]))
        found = [(values[:0], values[:0])]
        ends = np.repeat(starts + sizes, sizes)
        small = np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes)
        for step in range(1, SMALL_GROUP):
            at = np.flatnonzero(small & (np.arange(len(values)) + step < ends))
            a, b = values[at], values[at + step]
            close = (np.bitwise_count(a ^ b) <= distance) & (a != b)
            found.append((a[close], b[close]))
        for start, size in zip(starts, sizes, strict=True):
            if size > SMALL_GROUP:
                found.append(_near(np.unique(values[start : start + size]), distance))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    probes = prints.select("fp").mapInArrow(probe, "part int, value long, fp long")
    return probes.repartition("part", "value").sortWithinPartitions("part", "value").mapInArrow(verify, "a long, b long").distinct()


def _masks(width: int, threshold: int) -> Iterator[int]:
    from itertools import combinations

    for ones in range(threshold + 1):
        for bits in combinations(range(width), ones):
            yield sum(1 << b for b in bits)


def near_copies(docs: DataFrame, words: int = 3, distance: int = 3, seed: int = 42) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of few bits.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` that links reach.  Copies share a
    fingerprint and are compared once, however many they are.  Texts without words
    share fingerprint 0.  Rows that repeat a ``doc_id`` are all returned; null ids are
    grouped by their text but never name a group unless it has no other id.
    """
    prints = stored(fingerprints(docs, words, seed), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    groups = components(close_pairs(distinct, distance)).select(F.col("node").alias("fp"), "component")
    named = distinct.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = stored(named.join(lowest, "component").select("fp", "component_id"), "fingerprints")
    return prints.join(classes, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
