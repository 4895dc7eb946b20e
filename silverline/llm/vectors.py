"""Near-duplicate embeddings by counting collisions of one-dimensional projections."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.shared import components, stored

#: Directions at whose ends each vector is listed: the ones it lies farthest along.
ENDS = 8

#: Projections on which collisions are counted, and the half-width of a window in units of
#: the expected difference between two vectors just similar enough.
PROJECTIONS = 32
HALF_WIDTH = 1.5

#: Share of the pairs just similar enough that must pass the collision count.
RECALL = 0.9995

#: Vectors and directions multiplied at once, which bounds the memory of a task.
ROWS, AXES = 1_000, 4_096

#: Vectors compared with each other in one block; longer lists are split into such blocks.
BLOCK = 1500


def collision_count(similarity: float) -> tuple[float, int]:
    """Half-width of a window, and the collisions that a pair must have to be verified.

    For unit vectors of cosine ``similarity`` and Gaussian directions, projections differ by a
    normal variable of known spread, so the count is binomial and gives the recall.
    """
    spread = sqrt(max(2 - 2 * similarity, 1e-12))
    inside = erf(HALF_WIDTH / sqrt(2))
    missed = 0.0
    for count in range(PROJECTIONS + 1):
        missed += comb(PROJECTIONS, count) * inside**count * (1 - inside) ** (PROJECTIONS - count)
        if missed > 1 - RECALL:
            return HALF_WIDTH * spread, count
    return HALF_WIDTH * spread, PROJECTIONS


def colliding_pairs(units: np.ndarray, others: np.ndarray, half_width: float, least: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``units`` and ``others`` of pairs with at least ``least`` window collisions.

    On each projection ``others`` are sorted, and the window centred on each of ``units`` covers a
    run of ranks there.
    """
    directions = np.random.default_rng(seed).standard_normal((units.shape[1], PROJECTIONS))
    mine, theirs = units @ directions, others @ directions
    counts = np.zeros((len(units), len(others)), dtype=np.int8)
    for projection in range(PROJECTIONS):
        order = np.argsort(theirs[:, projection])
        ranked = theirs[order, projection]
        rank = np.empty(len(order), dtype=np.int16)
        rank[order] = np.arange(len(order))
        low = np.searchsorted(ranked, mine[:, projection] - half_width).astype(np.int16)
        high = np.searchsorted(ranked, mine[:, projection] + half_width, side="right").astype(np.int16)
        # One unsigned comparison tests both ends of the window.
        counts += (rank - low[:, None]).view(np.uint16) < (high - low).view(np.uint16)[:, None]
    return np.nonzero(counts >= least)


def farthest_ends(values: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The ``ENDS`` ends of directions along which each vector lies farthest, in ascending order.

    Directions are the columns of ``axes``; the end opposite to number ``i`` has that number plus their count.
    """
    out = np.empty((len(values), ENDS), dtype=np.int64)
    for row in range(0, len(values), ROWS):
        some = values[row : row + ROWS]
        reach, ends = np.full((len(some), ENDS), -np.inf), np.zeros((len(some), ENDS), dtype=np.int64)
        for first in range(0, axes.shape[1], AXES):
            along = some @ axes[:, first : first + AXES]
            numbers = np.arange(first, first + along.shape[1])
            numbers = np.broadcast_to(np.concatenate([numbers, numbers + axes.shape[1]]), (len(some), 2 * len(numbers)))
            reach, ends = np.hstack([reach, along, -along]), np.hstack([ends, numbers])
            best = np.argpartition(-reach, ENDS, axis=1)[:, :ENDS]
            reach, ends = np.take_along_axis(reach, best, axis=1), np.take_along_axis(ends, best, axis=1)
        out[row : row + ROWS] = np.sort(ends, axis=1)
    return out


def near_vectors(vectors: DataFrame, similarity: float = 0.95, seed: int = 7) -> DataFrame:
    """Link vectors with a cosine of at least ``similarity``.

    ``vectors`` has ``vec_id`` and ``embedding``; only vectors of equal length are compared.  Returns ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest ``vec_id`` reached) and ``kept``.
    Equal vectors are compared once.  Each is listed at the ends of the directions it lies
    farthest along, as similar vectors share such an end almost surely; the number of
    directions grows with the square root of the number of vectors, which keeps lists
    short.  Within a list, pairs must collide on enough sorted projections before their
    cosine is computed in double precision.  Null or zero vectors and those with null or
    non-finite parts have no links.  Rows that repeat a ``vec_id`` count as one vector's.
    """
    sound = F.size("embedding") > 0
    for test in (lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")),):
        sound = sound & F.forall("embedding", test)
    sound = F.coalesce(sound & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(sound, F.col("embedding").cast("array<double>")).alias("embedding"))
    classes = rows.where("embedding is not null and vec_id is not null").groupBy("embedding")
    classes = stored(classes.agg(F.min("vec_id").cast("long").alias("class_id"), F.count("*").alias("copies")), "vector-classes")
    directions = max(64, int(sqrt(classes.count())))
    half_width, least = collision_count(similarity)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes: dict[int, np.ndarray] = {}
        for batch in batches:
            lists = batch.column("embedding")
            lengths = lists.value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                if length not in axes:
                    axes[length] = np.random.default_rng(seed).standard_normal((length, directions))
                    axes[length] /= np.linalg.norm(axes[length], axis=0)
                same = batch.filter(pa.array(lengths == length))
                values = same.column("embedding").flatten().to_numpy().reshape(-1, length)
                # Vectors of different lengths never share an end.
                far = farthest_ends(values, axes[length]) + 2 * directions * length
                found = pa.ListArray.from_arrays(pa.array(np.arange(0, far.size + 1, ENDS, dtype=np.int32)), pa.array(far.ravel()))
                yield pa.RecordBatch.from_arrays([*same.columns, found], names=["class_id", "copies", "embedding", "ends"])

    listed = stored(classes.select("class_id", "copies", "embedding").mapInArrow(ends, "class_id long, copies long, embedding array<double>, ends array<long>"), "vector-lists")
    sizes = listed.select(F.explode("ends").alias("end")).groupBy("end").count()
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    # One row for each end of a direction.
    entries = listed.withColumn("end", F.explode("ends")).join(F.broadcast(sizes.select("end", blocks.alias("blocks"))), "end")
    own = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    entries = entries.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.struct("end", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    entries = entries.select(pair.alias("pair"), "own", "class_id", "copies", "embedding", "ends")

    def link(key: tuple, group: pa.Table) -> pa.Table:
        end, first, second = key[0].as_py().values()
        own = group.column("own").to_numpy()
        ids, copies = group.column("class_id").to_numpy(), group.column("copies").to_numpy()
        lists = group.column("ends").combine_chunks().flatten().to_numpy().reshape(-1, ENDS)
        values = group.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        units = values / np.linalg.norm(values, axis=1, keepdims=True)
        left, right = np.flatnonzero(own == first), np.flatnonzero(own == second)
        a, b = colliding_pairs(units[left], units[right], half_width, least, seed + 1)
        a, b = left[a], right[b]
        once = ids[a] < ids[b] if first == second else ids[a] != ids[b]
        a, b = a[once], b[once]
        close = np.concatenate([np.einsum("ij,ij->i", units[a[i : i + 100_000]], units[b[i : i + 100_000]]) >= similarity for i in range(0, len(a), 100_000)] or [np.zeros(0, bool)])
        a, b = a[close], b[close]
        # A pair that shares several ends counts at the first of them only.
        earlier = np.zeros(len(a), dtype=bool)
        for i in range(ENDS):
            earlier |= (lists[a, i, None] == lists[b]).any(axis=1) & (lists[a, i] < end)
        links = np.bincount(a[~earlier], copies[b[~earlier]], len(ids)) + np.bincount(b[~earlier], copies[a[~earlier]], len(ids))
        label = np.arange(len(ids))
        while True:
            lowest = np.minimum(label[a], label[b])
            new = label.copy()
            np.minimum.at(new, a, lowest)
            np.minimum.at(new, b, lowest)
            if (new == label).all():
                break
            label = new
        told = np.flatnonzero((links > 0) | (label != np.arange(len(ids))))
        return pa.table({"class_id": ids[told], "links": links[told].astype(np.int64), "near": ids[label[told]]})

    found = stored(entries.groupBy("pair").applyInArrow(link, "class_id long, links long, near long"), "vector-links")
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    linked = components(found.select(F.col("class_id").alias("a"), F.col("near").alias("b")))
    named = classes.join(links, "class_id", "left").join(linked.select(F.col("node").alias("class_id"), "component"), "class_id", "left")
    known = named.select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class_id").alias("component_id"),
    )
    known = stored(known, "vector-classes")
    return rows.join(known, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
