"""Distributed averaging of per-task arrays, without collecting them all on a single node."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airside.llm.ragged import from_bytes, to_bytes

CHUNK_SCHEMA = "start long, weight double, numbers binary"
_CHUNK_SIZE = 4096


def to_chunks(values: np.ndarray, weight: float = 1.0) -> pa.RecordBatch:
    """Split a task's array into rows matching ``CHUNK_SCHEMA``."""
    starts = np.arange(0, values.size, _CHUNK_SIZE)
    packed = to_bytes(values.astype(np.float64).ravel(), np.append(starts, values.size))
    return pa.record_batch(
        {
            "start": starts,
            "weight": np.full(len(starts), float(weight)),
            "numbers": packed,
        }
    )


def _sum_chunks(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total, total_weight = 0.0, 0.0
    for batch in batches:
        weights = batch["weight"].to_numpy()
        total += weights @ from_bytes(batch["numbers"], np.float64)[0].reshape(
            len(batch), -1
        )
        total_weight += weights.sum()
    yield pa.record_batch(
        {
            "start": [key[0].as_py()],
            "weight": [total_weight],
            "numbers": [total.tobytes()],
        }
    )


def weighted_sum(chunks: DataFrame, size: int) -> tuple[np.ndarray, float]:
    """Return the weighted sum of flat arrays of length ``size``, and their total weight."""
    total, total_weight = np.zeros(size), 0.0
    for start, total_weight, packed in (
        chunks.groupBy("start").applyInArrow(_sum_chunks, CHUNK_SCHEMA).collect()
    ):
        total[start : start + _CHUNK_SIZE] = np.frombuffer(packed)
    return total, total_weight


def weighted_mean(chunks: DataFrame, size: int) -> np.ndarray:
    """Return the weighted mean of flat arrays of length ``size``, or zeros if the input is empty."""
    total, total_weight = weighted_sum(chunks, size)
    return total / (total_weight or 1.0)
