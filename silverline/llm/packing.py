"""Best-fit packing of documents into sequences of a fixed length."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.llm.shared import stored, with_short_batches
from silverline.llm.tokens import encoded, tokenizer_path

#: Pieces that one task packs together.  More would save less than one sequence a shard.
PIECES_PER_SHARD = 25_000

#: Underfull bins in a row that may fail to empty before the exchange search ends.
PATIENCE = 30


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Place items, longest first, in the bin that they fill best; bins of item positions."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room for exactly r
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need = lengths[item]
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        with_room[room - need].append(chosen)
        rooms |= 1 << (room - need)
    return bins


def exchange(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty bins by exchanges that raise the sum of squared fills.

    The least filled bin gives its items away: an item moves into a fuller bin with room
    for it, or changes places with one or two shorter items there that leave room for
    it.  Every exchange makes a fuller bin fuller still at the cost of the least filled
    one, so the squared fill only rises and the search ends.  It stops when the bins
    are as few as their total length allows, or ``PATIENCE`` bins in a row could not be emptied.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    fewest = -(-sum(fill) // capacity)
    order = sorted((b for b in range(len(bins)) if fill[b] < capacity), key=lambda b: fill[b])
    closed = {b for b in range(len(bins)) if fill[b] == capacity}
    used, failed = len(bins), 0
    receivers = [(capacity - fill[b], b) for b in order]
    receivers.sort()
    for donor in order:
        if used <= fewest or failed >= PATIENCE:
            break
        if donor in closed:
            continue
        receivers.remove((capacity - fill[donor], donor))
        progress = True
        while bins[donor] and progress:
            progress = False
            for item in sorted(bins[donor], key=lambda i: -lengths[i]):
                move = _place(item, bins, lengths, receivers, fill[donor], capacity)
                if move is None:
                    continue
                room, target, back = move
                receivers.remove((room, target))
                gain = lengths[item] - sum(lengths[i] for i in back)
                bins[target] = [i for i in bins[target] if i not in back] + [item]
                bins[donor] = [i for i in bins[donor] if i != item] + list(back)
                fill[target] += gain
                fill[donor] -= gain
                if fill[target] < capacity:
                    insort(receivers, (capacity - fill[target], target))
                else:
                    closed.add(target)
                progress = True
                break
        used -= not bins[donor]
        failed = failed + 1 if bins[donor] else 0
    return [b for b in bins if b]


def _place(item, bins, lengths, receivers, donor_fill, capacity):
    """A bin for ``item`` as (room, bin, items it gives back), or None."""
    need = lengths[item]
    at = bisect_left(receivers, (need, -1))
    if at < len(receivers):
        return (*receivers[at], ())
    for room, target in reversed(receivers):
        if capacity - room < donor_fill:
            continue
        inside = sorted(bins[target], key=lambda i: lengths[i])
        sizes = [lengths[i] for i in inside]
        one = bisect_left(sizes, need - room)
        if one < len(sizes) and sizes[one] < need:
            return room, target, (inside[one],)
        low, high = 0, len(sizes) - 1
        while low < high:
            pair = sizes[low] + sizes[high]
            if need - room <= pair < need:
                return room, target, (inside[low], inside[high])
            low, high = (low + 1, high) if pair < need - room else (low, high - 1)
    return None


def pack(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and place within the bin for each length (all at most ``capacity``)."""
    numbers, places = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for number, items in enumerate(exchange(best_fit(lengths, capacity), lengths, capacity)):
        place = 0
        for item in items:
            numbers[item], places[item] = number, place
            place += lengths[item]
    return numbers, places


def token_pieces(docs: DataFrame, capacity: int, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Cut documents into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start`` (ids of the document before the piece),
    ``length`` and ``ids_crc32``.  Only documents longer than ``capacity`` are cut; their
    first piece takes the remainder, so all others are full.  A null text is empty and
    still holds its end id.
    """
    file = tokenizer_path(tokenizer)
    with_short_batches(docs.sparkSession)
    schema = T.StructType(
        [docs.schema["doc_id"], T.StructField("piece", T.IntegerType())]
        + [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            for row, ids in enumerate(encoded(batch.column("text").to_pylist(), file, end_id)):
                n = len(ids) // 4
                ends = range(n % capacity or capacity, n + 1, capacity)
                for piece, end in enumerate(ends):
                    start = 0 if piece == 0 else end - capacity
                    rows.append(row)
                    out.append((piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
            columns = zip(*out, strict=True) if out else [[]] * 4
            arrays = [pa.array(list(c), t) for c, t in zip(columns, (pa.int32(), *[pa.int64()] * 3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), *arrays], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as the search finds.

    Returns the pieces of ``token_pieces`` with ``sequence_id`` and ``offset``, the piece's
    place there; sequences are filled without gaps from 0.  Pieces are dealt at random
    into shards of bounded size, and each shard is packed best-fit and then improved by
    exchanges.  Repeated rows are packed as often as they occur; an empty table gives no
    rows.
    """
    pieces = stored(token_pieces(docs, capacity, tokenizer), "pieces")
    shards = max(1, -(-pieces.count() // PIECES_PER_SHARD))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "doc_id", "piece"], ascending=False, ignore_index=True)
        numbers, places = pack(shard["length"].tolist(), capacity)
        return shard.drop(columns="shard").assign(sequence_id=numbers + (int(shard["shard"].iloc[0]) << 32), offset=places)

    return dealt.groupBy("shard").applyInPandas(place, schema)
