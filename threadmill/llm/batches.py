"""Helpers for vectorized, byte-level processing of text in Arrow batches."""

import gc
import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from threadmill.session import with_settings

Built = TypeVar("Built")

# Intermediate arrays use tens of bytes of memory per byte of input text.
_SLICE_BYTES = 2 * 2**20


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against ``TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


class WorkerCache(Generic[Built]):
    """A value built once per Python worker from a broadcast variable and cached across tasks."""

    def __init__(
        self, spark: SparkSession, source: Any, factory: Callable[[Any], Built]
    ):
        self._shared = spark.sparkContext.broadcast({"source": source})
        self._build = factory

    def get(self) -> Built:
        """Return this worker's cached value, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            # Values from earlier jobs have reference cycles in their caches and would accumulate.
            gc.collect()
            cache["built"] = self._build(cache["source"])
        return cache["built"]


def limit_batch_bytes(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at a few megabytes, since the JVM and Python each hold a full batch."""
    return with_settings(
        df, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_SLICE_BYTES)}
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most a few megabytes of ``column`` each, not counting the last row."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        slice_ids = (np.cumsum(sizes) - sizes) // _SLICE_BYTES
        split_points = np.flatnonzero(np.diff(slice_ids)) + 1
        for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_spans(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the byte spans between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Return the distinct spans from :func:`slice_spans` and each span's dictionary index."""
    encoded = slice_spans(data, offsets).dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )
