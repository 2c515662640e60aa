"""Exchanging numpy columns between tasks in compressed packets instead of single rows.

A packet is a row ``dest, kind, size, data``.  Rows for the same ``dest`` meet
in one task; ``data`` holds the number of rows and then one column after
another, so that each compresses by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "dest int, kind int, size bigint, data binary"
_NAMES = ["dest", "kind", "size", "data"]


def packets(dest: np.ndarray, kind: int, columns: list[np.ndarray],
            texts: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> pa.RecordBatch:
    """One packet for each value of ``dest``, holding its rows of ``columns`` in their order.

    ``texts`` adds a byte string to every row: ``(bytes, starts, ends)``.
    """
    order = np.argsort(dest, kind="stable")
    values, first = np.unique(dest[order], return_index=True)
    rows = []
    for a, b in zip(first.tolist(), [*first[1:].tolist(), len(dest)]):
        own = order[a:b]
        raw = np.int64(len(own)).tobytes() + b"".join(c[own].tobytes() for c in columns)
        if texts is not None:
            data, starts, ends = texts
            raw += gathered(data, starts[own], ends[own]).tobytes()
        rows.append((len(raw), pa.compress(raw, "zstd", asbytes=True)))
    return pa.RecordBatch.from_arrays(
        [pa.array(values, pa.int32()), pa.array(np.full(len(values), kind, np.int32)),
         pa.array([n for n, _ in rows], pa.int64()), pa.array([d for _, d in rows], pa.binary())], _NAMES)


def gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenation of ``data[start:end]`` for all pairs."""
    n = ends - starts
    return data[np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())]


def opened(packet: tuple[int, bytes], dtypes: list) -> tuple[list[np.ndarray], np.ndarray]:
    """Columns of a packet, and the bytes of its texts."""
    raw, at, out = packet[1], 8, []
    rows = int(np.frombuffer(raw, np.int64, 1)[0])
    for t in dtypes:
        out.append(np.frombuffer(raw, t, rows, at))
        at += rows * np.dtype(t).itemsize
    return out, np.frombuffer(raw, np.uint8, offset=at)


def exchange(df: DataFrame) -> DataFrame:
    """Bring the packets of each ``dest`` together, one ``dest`` after the other."""
    return df.repartition("dest").sortWithinPartitions("dest")


def arriving(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[int, bytes]]]]:
    """``(dest, [(kind, data), ...])`` of a task's packets after :func:`exchange`."""
    held: list[tuple[int, bytes]] = []
    now = None
    for batch in batches:
        for dest, kind, size, data in zip(*(batch.column(n).to_pylist() for n in _NAMES)):
            if dest != now and held:
                yield now, held
                held = []
            now = dest
            held.append((kind, pa.decompress(data, size, "zstd", asbytes=True)))
    if held:
        yield now, held
