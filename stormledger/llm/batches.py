"""Chunking helpers that bound task memory regardless of batch or text size."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

_WINDOW_BYTES = 1 << 20
_WHITE_SPACE = re.compile(rb"\s")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already sets a limit.

    With Spark's default, every task holds several copies of a 64 MB batch across the JVM and
    Python. The setting is not restored, because Spark only reads it when an action runs.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. An oversized row gets its own."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        cutoff = np.searchsorted(
            end_offsets, end_offsets[start] - sizes[start] + limit, side="right"
        )
        stop = max(int(cutoff), start + 1)
        yield slice(start, stop)
        start = stop


def slice_runs(is_run_start: np.ndarray) -> Iterator[slice]:
    """Return one slice per run, given a mask of the rows that start a run."""
    bounds = [*np.flatnonzero(is_run_start).tolist(), len(is_run_start)]
    return map(slice, bounds, bounds[1:])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def iter_text_windows(text: bytes) -> Iterator[bytes]:
    """Yield the full text in chunks of about 1 MB, splitting only at ASCII whitespace."""
    start = 0
    while start < len(text):
        match = _WHITE_SPACE.search(text, start + _WINDOW_BYTES)
        stop = match.start() if match else len(text)
        yield text[start:stop]
        start = stop
