"""Passages that documents repeat from each other, found in enhanced suffix arrays.

Texts are compared as UTF-8 bytes.  Every window of ``length`` bytes picks one short gram in it
by content alone (the one with the smallest hash), so equal windows pick the same gram.
All windows that pick one occurrence of a gram form a fragment.  Fragments that are equal
as a whole are grouped by their hash; different fragments round the same gram are brought
together, and only there are suffixes sorted.  No task needs a whole corpus, and unrelated
text is never compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.llm.shared import stored, with_short_batches

#: Bytes of a gram: three times eight, which is how it is hashed.
GRAM = 24

#: Windows in one fragment at most.  Only periodic text has longer runs; they are split.
RUN = 60

#: Text examined at once, in bytes, and fragments whose suffixes are sorted together.
BATCH_BYTES = 2 << 20
FRAGMENTS = 2_500


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


#: An odd number and its inverse modulo 2**64, which make hashes of runs independent of place.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def picked_grams(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fragments of a text: gram hash, fragment hash, first window's start, number of windows."""
    one = _mix(np.frombuffer(text, dtype=np.uint8).astype(np.uint64) + np.uint64(1))
    for step in (1, 2, 4):
        one = _mix(one[:-step] + (one[step:] << np.uint64(1)))
    before = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(one * _powers(_BASE, len(one) - 1), dtype=np.uint64)])
    one = _mix(one[: 8 - GRAM] + (one[8 : 16 - GRAM] << np.uint64(1)) + (one[GRAM - 8 :] << np.uint64(2)))
    span, step, least = length - GRAM + 1, 1, one
    while 2 * step <= span:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    windows = len(one) - span + 1
    least = np.minimum(least[:windows], least[span - step : span - step + windows])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    counts = np.diff(np.append(first, windows))
    parts = -(-counts // RUN)
    inner = RUN * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    counts = np.minimum(np.repeat(counts, parts) - inner, RUN)
    first, least = np.repeat(first, parts) + inner, np.repeat(least[first], parts)
    whole = (before[first + counts + length - 8] - before[first]) * _powers(_INVERSE, len(text))[first]
    return least, _mix(whole + counts.astype(np.uint64)), first, counts


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Gather small Arrow batches into tables of about ``BATCH_BYTES``."""
    kept, size = [], 0
    for batch in batches:
        kept.append(batch)
        size += batch.nbytes
        if size >= BATCH_BYTES:
            yield pa.Table.from_batches(kept)
            kept, size = [], 0
    if kept:
        yield pa.Table.from_batches(kept)


def _split(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts ``keys``, and where each run of equal ones starts in it."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(keys)])


def _equal_fragments(hashes: np.ndarray, grams: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal fragments: those whose own hash and whose gram's hash are equal.

    Returns an order that puts them together by ascending document, the start of each group
    in it, and which rows of the order belong to their group's first document.
    """
    order = np.argsort(ids, kind="stable")
    order = order[np.argsort(hashes[order], kind="stable")]
    one, other, ranked = hashes[order], grams[order], ids[order]
    edges = np.flatnonzero(np.concatenate([[True], (one[1:] != one[:-1]) | (other[1:] != other[:-1])])[: len(order)])
    return order, edges, ranked == np.repeat(ranked[edges], np.diff(np.append(edges, len(order))))


_FRAGMENT_GROUPS = "gram long, start long, n_bytes long, first_id long, doc_ids array<long>, starts array<long>"


def shared_fragments(docs: DataFrame, length: int) -> DataFrame:
    """Equal fragments of different documents, and those that may be equal in part.

    Rows with ``doc_ids`` and ``starts`` list where several documents hold the same ``n_bytes``.  Rows
    with ``gram`` and ``start`` are fragments of document ``first_id`` whose gram also stands in a
    different fragment of another document.  Copies within a batch of documents are
    grouped there, and only their first document is sent on, so a passage in a third of
    all documents reaches no task more often than there are batches.
    """
    shards = 6 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["gram", "start", "n_bytes", "first_id", "doc_ids", "starts"]

    def copies(order: np.ndarray, edges: np.ndarray, first: np.ndarray, ids: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
        several = np.add.reduceat(~first, edges) > 0 if len(edges) else np.zeros(0, dtype=bool)
        sizes = np.diff(np.append(edges, len(order)))
        members = order[np.repeat(several, sizes)]
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes[several])]).astype(np.int32))
        heads = order[edges[several]]
        none = pa.nulls(len(heads), pa.int64())
        lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (ids[members], places[members] >> 6)]
        return pa.RecordBatch.from_arrays([none, none, pa.array((places[heads] & 63) + length - 1), pa.array(ids[heads]), *lists], names=names)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _batches(batches):
            found = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True):
                data = text.as_buffer().to_pybytes()
                if len(data) >= length:
                    grams, hashes, starts, counts = picked_grams(data, length)
                    found.append((grams, hashes, np.full(len(grams), doc_id), starts * 64 + counts))
            if not found:
                continue
            grams, hashes, ids, places = (np.concatenate(x) for x in zip(*found, strict=True))
            order, edges, first = _equal_fragments(hashes, grams, ids)
            groups = copies(order, edges, first, ids, places)
            if groups.num_rows:
                yield shard_row(-1 - int(ids[0]) % 1_000_000_007, grams[:0], hashes[:0], ids[:0], places[:0], groups)
            kept = np.sort(order[first])
            shard = (grams[kept] % np.uint64(shards)).astype(np.int64)
            inner, edges = _split(shard)
            for chosen in np.split(inner, edges[1:]):
                rows = kept[chosen]
                yield shard_row(int(shard[chosen[0]]), grams[rows] // np.uint64(shards), hashes[rows], ids[rows], places[rows], groups[:0])

    def shard_row(shard: int, grams: np.ndarray, hashes: np.ndarray, ids: np.ndarray, places: np.ndarray, groups: pa.RecordBatch) -> pa.RecordBatch:
        values = (grams.astype(np.uint32).view(np.int32), hashes.view(np.int64), ids, places)
        lists = [pa.array([v], pa.list_(k)) for v, k in zip(values, (pa.int32(), *[pa.int64()] * 3), strict=True)]
        copied = pa.ListArray.from_arrays(pa.array([0, groups.num_rows], pa.int32()), groups.to_struct_array())
        return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), *lists, copied], names=["shard", "grams", "hashes", "doc_ids", "places", "copies"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, kept = None, []
        for batch in batches:
            for at, shard in enumerate(batch.column("shard").to_pylist()):
                if shard < 0:
                    yield pa.RecordBatch.from_struct_array(batch.column("copies")[at].values)
                    continue
                if shard != now and kept:
                    yield from compare(now, kept)
                    kept = []
                now = shard
                kept.append([batch.column(c)[at].values.to_numpy() for c in ("grams", "hashes", "doc_ids", "places")])
        if kept:
            yield from compare(now, kept)

    def compare(shard: int, kept: list) -> Iterator[pa.RecordBatch]:
        grams, hashes, ids, places = (np.concatenate(x) for x in zip(*kept, strict=True))
        order, edges, first = _equal_fragments(hashes, grams, ids)
        yield copies(order, edges, first, ids, places)
        order = order[first]
        inner, edges = _split(grams[order])
        order = order[inner]
        ranked = ids[order]
        many = np.minimum.reduceat(ranked, edges) != np.maximum.reduceat(ranked, edges)
        chosen = order[np.repeat(many, np.diff(np.append(edges, len(order))))]
        wide = grams[chosen].view(np.uint32).astype(np.int64) * shards + shard
        none = pa.nulls(len(chosen), pa.list_(pa.int64()))
        values = [pa.array(x) for x in (wide, places[chosen] >> 6, (places[chosen] & 63) + length - 1, ids[chosen])]
        yield pa.RecordBatch.from_arrays([*values, none, none], names=names)

    texts = docs.where(F.octet_length("text") >= length).where("doc_id is not null")
    fields = "shard int, grams array<int>, hashes array<long>, doc_ids array<long>, places array<long>, "
    picked = texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    picked = picked.mapInArrow(pick, fields + f"copies array<struct<{_FRAGMENT_GROUPS.replace(' ', ':').replace(',:', ',')}>>")
    return picked.repartition("shard").sortWithinPartitions("shard").mapInArrow(meet, _FRAGMENT_GROUPS)


def suffix_groups(fragments: list[bytes], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Maximal repeats of at least ``length`` bytes among fragments.

    Yields each repeat's length and all its occurrences as (fragment, start).  Suffixes
    are sorted by prefix doubling; one scan with a stack walks the tree of intervals
    with a common prefix, and an interval counts if its suffixes have different bytes
    before them, as it could be extended to the left otherwise.
    """
    sizes = np.array([len(f) for f in fragments])
    text = np.frombuffer(b"".join(fragments) + bytes(256), dtype=np.uint8)
    total = int(sizes.sum())
    owner = np.repeat(np.arange(len(fragments)), sizes)
    begins = np.cumsum(sizes) - sizes
    left = (begins + sizes)[owner] - np.arange(total)
    value = np.zeros(total + 128, dtype=np.uint64)
    for byte in range(8):
        value[:total] = (value[:total] << np.uint64(8)) | np.where(left > byte, text[byte : byte + total], 0).astype(np.uint64)
    ranks, step = [], 8
    while True:
        rank = np.unique(value[:total], return_inverse=True)[1].astype(np.uint64) + np.uint64(1)
        ranks.append((step, np.append(rank, np.zeros(128, dtype=np.uint64))))
        if step >= sizes.max():
            break
        after = np.where(left > step, ranks[-1][1][step : step + total] if step < 128 else 0, 0).astype(np.uint64)
        value[:total] = (rank << np.uint64(32)) | after
        step *= 2
    suffixes = np.flatnonzero(left >= length)
    suffixes = suffixes[np.argsort(ranks[-1][1][suffixes], kind="stable")]
    a, b = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(a), dtype=np.int64)
    for step, rank in reversed(ranks):
        inside = (a + common < total) & (b + common < total) & (common < np.minimum(left[a], left[b]))
        same = inside & (rank[np.minimum(a + common, total)] == rank[np.minimum(b + common, total)])
        common += step * same
    for _ in range(8):
        inside = common < np.minimum(left[a], left[b])
        common += inside & (text[a + common] == text[b + common])
    common = np.minimum(common, np.minimum(left[a], left[b]))

    before = np.where(suffixes == begins[owner[suffixes]], -1 - np.arange(len(suffixes)), text[suffixes - 1].astype(np.int64))
    starts = np.flatnonzero((common >= length) & ~np.concatenate([[False], common[:-1] >= length])[: len(common)])
    for start in starts.tolist():
        stack: list[tuple[int, int]] = []
        at = start
        while True:
            shared = int(common[at]) if at < len(common) and common[at] >= length else 0
            first = at
            while stack and stack[-1][0] > shared:
                depth, first = stack.pop()
                if (before[first : at + 1] != before[first]).any():
                    members = suffixes[first : at + 1]
                    yield depth, list(zip(owner[members].tolist(), (members - begins[owner[members]]).tolist(), strict=True))
            if not shared:
                break
            if not stack or stack[-1][0] < shared:
                stack.append((shared, first))
            at += 1


def repeat_groups(docs: DataFrame, length: int = 50, carried: tuple[str, ...] = ()) -> DataFrame:
    """Groups of places where documents hold the same ``length`` or more bytes.

    Returns ``n_bytes``, ``first_id`` (the smallest document) and the arrays ``doc_ids`` and ``starts`` (byte
    offsets).  A repeat is followed as far as the fragments round one gram reach, so a
    longer passage appears as overlapping groups.  Equal fragments form one group; where
    fragments are equal in part, their first document stands for all its copies.  Null
    ids, null texts and texts below ``length`` have no repeats.  A caller that joins ``docs`` again names the
    columns it needs in ``carried``, so that texts are shuffled once for both.
    """
    with_short_batches(docs.sparkSession)
    known = stored(shared_fragments(docs, length), "fragments")
    kind = docs.schema["doc_id"].dataType
    mixed = known.where("gram is not null").groupBy(F.col("first_id").cast(kind).alias("doc_id"))
    mixed = mixed.agg(F.collect_list("gram").alias("grams"), F.collect_list("start").alias("starts"), F.collect_list("n_bytes").alias("sizes"))
    # An outer join, so that removing the repeats can use the same shuffled texts again.
    texts = docs.select("doc_id", "text", *carried).join(mixed, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, *lists in zip(*(batch.column(c) for c in ("doc_id", "text", "grams", "starts", "sizes")), strict=True):
                if lists[0].is_valid and text.is_valid:
                    data, doc_id = text.as_buffer().to_pybytes(), doc_id.as_py()
                    rows.extend((gram, data[start : start + size], doc_id, start) for gram, start, size in zip(*(x.values.to_pylist() for x in lists), strict=True))
            for at in range(0, len(rows), 50_000):
                some = rows[at : at + 50_000]
                columns = [pa.array([row[i] for row in some], k) for i, k in enumerate((pa.int64(), pa.binary(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["gram", "fragment", "doc_id", "start"])

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[bytes, int, int]] = []
        now = None
        for batch in batches:
            for gram, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if gram != now and len(kept) >= FRAGMENTS:
                    yield groups(kept)
                    kept = []
                now = gram
                kept.append(row)
        if kept:
            yield groups(kept)

    def groups(kept: list) -> pa.RecordBatch:
        out = []
        for size, members in suffix_groups([fragment for fragment, _, _ in kept], length):
            ids = [kept[number][1] for number, _ in members]
            if min(ids) != max(ids):
                out.append((size, min(ids), ids, [kept[number][2] + inner for number, inner in members]))
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], k) for i, k in enumerate(kinds)], names=["n_bytes", "first_id", "doc_ids", "starts"])

    fragments = texts.mapInArrow(cut, "gram long, fragment binary, doc_id long, start long")
    parts = fragments.repartition("gram").sortWithinPartitions("gram").mapInArrow(group, "n_bytes long, first_id long, doc_ids array<long>, starts array<long>")
    return known.where("gram is null").select("n_bytes", "first_id", "doc_ids", "starts").union(parts)


def without_repeats(docs: DataFrame, length: int = 50, carried: tuple[str, ...] = ()) -> DataFrame:
    """Remove every passage of ``length`` or more bytes that a smaller ``doc_id`` has too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of the remaining bytes; if columns of ``docs``
    are to be ``carried`` along, also those and ``kept_text``, without characters cut in half.  Repeats are judged on
    the texts as given, and those within one document stay.  A null text is empty.
    Rows that repeat a ``doc_id`` count as one document and lose the same spans.
    """
    groups = repeat_groups(docs, length, carried)
    places = groups.select("n_bytes", "first_id", F.explode(F.arrays_zip("doc_ids", "starts")).alias("p"))
    later = places.where("p.doc_ids > first_id").select(F.col("p.doc_ids").alias("doc_id"), "p.starts", "n_bytes")
    spans = later.groupBy("doc_id").agg(F.collect_list("starts").alias("starts"), F.collect_list("n_bytes").alias("sizes"))
    spans = spans.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    schema = T.StructType(
        [docs.schema["doc_id"]]
        + [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
        + [T.StructField("kept_sha256", T.StringType())]
    )
    if carried:
        schema = T.StructType([*schema.fields, T.StructField("kept_text", T.StringType()), *(docs.schema[c] for c in carried)])
    kinds = [*[pa.int64()] * 3, pa.string(), pa.string()][: 4 + bool(carried)]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts, sizes in zip(*(batch.column(c) for c in ("text", "starts", "sizes")), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                gone = spans_left = 0
                kept = data
                if starts.is_valid:
                    edge = np.zeros(len(data) + 1, dtype=np.int64)
                    begin, size = starts.values.to_numpy(), sizes.values.to_numpy()
                    np.add.at(edge, np.minimum(begin, len(data)), 1)
                    np.add.at(edge, np.minimum(begin + size, len(data)), -1)
                    stay = np.cumsum(edge)[:-1] == 0
                    kept = np.frombuffer(data, dtype=np.uint8)[stay].tobytes()
                    gone = len(data) - len(kept)
                    spans_left = int((~stay[1:] & stay[:-1]).sum()) + int(len(stay) > 0 and not stay[0])
                out.append((len(data), gone, spans_left, hashlib.sha256(kept).hexdigest(), *[kept.decode(errors="ignore")] * bool(carried)))
            columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, *(batch.column(c) for c in carried)], names=schema.names)

    return docs.select("doc_id", "text", *carried).join(spans, "doc_id", "left").mapInArrow(remove, schema)
