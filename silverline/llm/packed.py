"""Arrays packed into binary columns, so that a shuffle moves them in few rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def pack(values: np.ndarray) -> bytes:
    """Numbers as bytes, those of equal weight side by side, which compresses well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(np.dtype(kind).itemsize, len(data) // np.dtype(kind).itemsize)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def run_starts(ranked: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(ranked)])


def by_part(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each part, in their order."""
    order = np.argsort(parts, kind="stable")
    starts = run_starts(parts[order])
    for rows in np.split(order, starts[1:]) if len(order) else []:
        yield int(parts[rows[0]]), rows
