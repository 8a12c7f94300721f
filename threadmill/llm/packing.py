"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing.

A document is split only if it exceeds the sequence length. The resulting pieces are assigned to
pools in pseudo-random order, and each pool is partitioned into windows of near-equal length.
Packing uses only the lengths; token ids are shuffled once, when joined to their placements.
"""

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.batches import (
    WorkerCache,
    flatten,
    slice_batches,
    read_tokenizer,
    slice_spans,
    limit_batch_bytes,
)
from threadmill.llm.byte_level import is_plain_byte_level
from threadmill.llm.text import text_or_empty
from threadmill.llm.token_ids import ID_BYTES, TextEncoder, WordEncoder, pack_token_ids
from threadmill.operators.ordering import with_position, with_running_total
from threadmill.sources.scratch import materialize, create_snapshot

# Larger pools do not improve packing efficiency, and need more iterations to find the window count.
POOL_PIECES = 1024

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_PLACEMENT_SCHEMA = "serial bigint, pool bigint, window bigint, offset bigint"

# (load in tokens, piece indices)
Window = tuple[int, list[int]]


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the token ids into pieces.

    Returns ``(doc_id, start, length, doc_tokens, ids)``. Every piece except a document's last holds
    ``capacity`` ids, stored as little-endian unsigned 32-bit integers. A null or empty text yields
    only ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Every row is treated as a document,
    even if its id is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    source = read_tokenizer(tokenizer_file)
    encoder_cls = WordEncoder if is_plain_byte_level(source) else TextEncoder
    encoder = WorkerCache(documents.sparkSession, source, encoder_cls)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            encoded, offsets = flatten(encoder.get().encode(batch["text"]))
            pa.default_memory_pool().release_unused()
            ids = np.insert(encoded.view("<u4"), offsets[1:] // ID_BYTES, end_id)
            doc_tokens = np.diff(offsets) // ID_BYTES + 1
            row_indices = np.arange(len(batch)).repeat(-(-doc_tokens // capacity))
            start = (
                np.arange(len(row_indices)) - row_indices.searchsorted(row_indices)
            ) * capacity
            length = np.minimum(doc_tokens[row_indices] - start, capacity)
            bounds = np.concatenate([[0], length.cumsum()]) * ID_BYTES
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[row_indices],
                    "ids": slice_spans(ids.view(np.uint8), bounds).cast(pa.binary()),
                }
            )

    text = F.make_valid_utf8(text_or_empty()).alias("text")
    texts = limit_batch_bytes(documents.select(F.col("doc_id").cast("long"), text))
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Requires ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Other columns pass
    through unless they share a name with an output column. No task handles more than
    ``pool_pieces`` pieces at once, regardless of id skew. Placements are independent of
    partitioning, except that pieces tied on the three required columns may swap. Empty input
    produces empty output.
    """
    piece = F.struct("*").alias("piece")
    numbered = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("serial"), piece
    )
    is_valid_length = F.coalesce(
        F.col("piece.length").between(1, capacity), F.lit(False)
    )
    snapshot = create_snapshot(numbered, n_misfits=F.count_if(~is_valid_length))
    if snapshot.measures["n_misfits"]:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    lengths = snapshot.rows.select(
        "serial", "piece.doc_id", "piece.start", "piece.length"
    )
    hashed = lengths.withColumn("draw", F.xxhash64("doc_id", "start"))
    # Fill pools evenly, because a small final pool would pack poorly.
    n_pools = max(1, math.ceil(snapshot.n_rows / pool_pieces))
    pool = F.col("position") % n_pools
    pooled = with_position(hashed, ["draw", "doc_id", "start", "length"]).select(
        "serial", "position", "length", pool.alias("pool")
    )

    def pack_group(pool_rows: pa.Table) -> pa.Table:
        return _pack_pool(pool_rows.sort_by("position"), capacity)

    placements = materialize(
        pooled.groupBy("pool").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )
    window_counts = placements.groupBy("pool").agg(
        (F.max("window") + 1).alias("n_windows")
    )
    first_ids = with_running_total(window_counts, F.col("n_windows"), ["pool"]).select(
        "pool", (F.col("running_total") - F.col("n_windows")).alias("first_id")
    )
    return snapshot.rows.join(placements.join(first_ids, "pool"), "serial").select(
        "piece.*", (F.col("first_id") + F.col("window")).alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return ``(sequence_id, n_tokens, offsets, ids)``, with ``ids`` padded to ``capacity``.

    ``offsets`` holds the start of each piece, for masking attention between documents.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, capacity * ID_BYTES, F.lit(pack_token_ids([pad_id])))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def fit_windows(lengths: Sequence[int], capacity: int) -> list[Window]:
    """Balance the lengths across windows, adding windows until none exceeds ``capacity``."""
    n_windows = max(
        math.ceil(sum(lengths) / capacity),
        sum(2 * length > capacity for length in lengths),
    )
    while True:
        windows = balance_windows(lengths, n_windows)
        excess = sum(max(0, load - capacity) for load, _ in windows)
        if not excess:
            return windows
        n_windows += math.ceil(excess / capacity)


def balance_windows(lengths: Sequence[int], n_windows: int) -> list[Window]:
    """Partition the lengths into at most ``n_windows`` near-equal windows by largest differencing.

    Each length starts as its own partial partition. The two partitions with the largest spread are
    merged, pairing the heaviest window of one with the lightest of the other, until one remains.
    A partial partition is a heap of only its non-empty windows, so empty ones add no merge cost.
    """
    # Heap entries: (negated spread, tie-breaker, maximum load, windows).
    queue = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(lengths)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        (_, tie, max_load, left), (_, _, right_max, right) = heapq.heappop(
            queue
        ), heapq.heappop(queue)
        smaller, larger = sorted([left, right], key=len)
        # The heaviest windows pair with empty ones, so only the lightest of each side are merged.
        n_pairs = len(smaller) + len(larger) - n_windows
        ascending = [heapq.heappop(larger) for _ in range(n_pairs)]
        descending = [heapq.heappop(smaller) for _ in range(n_pairs)][::-1]
        merged = [(a[0] + b[0], a[1] + b[1]) for a, b in zip(ascending, descending)]
        for window in smaller + merged:
            heapq.heappush(larger, window)
        max_load = max(max_load, right_max, *(load for load, _ in merged))
        min_load = larger[0][0] if len(larger) == n_windows else 0
        heapq.heappush(queue, (min_load - max_load, tie, max_load, larger))
    return queue[0][3] if queue else []


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    lengths = pool["length"].to_pylist()
    window_ids, offsets = np.empty((2, len(lengths)), np.int64)
    # Number windows in the pool's pseudo-random order to avoid clustering long documents.
    windows = sorted(
        piece_indices for _, piece_indices in fit_windows(lengths, capacity)
    )
    for window_id, piece_indices in enumerate(windows):
        offset = 0
        for index in piece_indices:
            window_ids[index], offsets[index] = window_id, offset
            offset += lengths[index]
    return pa.table(
        {
            "serial": pool["serial"],
            "pool": pool["pool"],
            "window": window_ids,
            "offset": offsets,
        }
    )
