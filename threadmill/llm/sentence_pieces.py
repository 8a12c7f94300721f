"""N-best SentencePiece encoding of whole texts (e.g. for subword regularization) and decoding.

Viterbi runs once per distinct unit in a batch. Deviating from the best path within a unit costs at
least that unit's margin, so the n best paths differ only in the n - 1 units with the smallest
margins. The A* search covers only those units, so its cost is independent of text length.
"""

import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from threadmill.llm.batches import (
    WorkerCache,
    dictionary_encode_spans,
    flatten,
    slice_batches,
    read_tokenizer,
    limit_batch_bytes,
)
from threadmill.llm.piece_lattice import SCORE_UNIT, PieceLattice
from threadmill.llm.text import text_or_empty
from threadmill.llm.token_ids import ID_BYTES

N_BEST = 4

# SentencePiece's whitespace marker, and its decoded form of the unknown piece.
_SPACE = "▁"
_UNKNOWN_TEXT = " ⁇ "
# Each cached unit takes about 220 bytes.
_MAX_CACHED_UNITS = 400_000
# A cache entry is a header of two 64-bit integers (score and margin), followed by the token ids.
_HEAD_BYTES = 16


def encode_n_best(
    documents: DataFrame,
    model_file: str,
    n: int = N_BEST,
    carry: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Return each row's ``n`` best encodings as the ``carry`` columns plus ``(rank, score, ids)``.

    ``rank`` is zero-based, and ``score`` is the sum of :func:`piece_scores`. Ties are ordered
    deterministically. A text with fewer than ``n`` encodings yields fewer rows; a null or empty text
    yields one encoding with no ids. Out-of-vocabulary characters use byte fallback if the model
    supports it, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows produce duplicate results,
    other columns are ignored, and empty input produces empty output.

    ``verify`` adds a ``round_trip`` column indicating whether the ids decode to exactly the bytes
    that were encoded. This is much cheaper than calling :func:`decode` later, because the ids are
    still in memory.

    With a BPE model, the best path may differ from the result of the model's own greedy merging.
    """
    if n < 1 or {"rank", "score", "ids", "round_trip"} & set(carry):
        raise ValueError(
            "n must be positive, and rank, score, ids and round_trip cannot be carried"
        )
    source = read_tokenizer(model_file)
    encoder = WorkerCache(documents.sparkSession, source, _Encoder)
    decoder = WorkerCache(documents.sparkSession, source, _Decoder)
    texts = documents.select(
        F.struct(*carry).alias("row"), F.make_valid_utf8(text_or_empty()).alias("text")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            row_indices, ranks, scores, paths = zip(
                *encoder.get().encode(batch["text"].to_pylist(), n)
            )
            ids, offsets = flatten(pa.array(paths, pa.large_binary()))
            id_lists = pa.ListArray.from_arrays(
                (offsets // ID_BYTES).astype(np.int32), ids.view("<i4")
            )
            columns = [
                batch["row"].take(list(row_indices)),
                pa.array(ranks, pa.int32()),
                pa.array(scores),
            ]
            encoded = pa.record_batch(
                [*columns, id_lists], ["row", "rank", "score", "ids"]
            )
            if verify:
                expected = batch["text"].take(list(row_indices)).cast(pa.binary())
                encoded = encoded.append_column(
                    "round_trip", pc.equal(decoder.get()(id_lists), expected)
                )
            yield encoded

    added_fields = "rank int, score double, ids array<int>" + (
        ", round_trip boolean" if verify else ""
    )
    schema = f"{texts.select('row').schema.toDDL()}, {added_fields}"
    encodings = limit_batch_bytes(texts).mapInArrow(encode_batches, schema)
    return encodings.select("row.*", *encodings.columns[1:])


def decode(ids: Column | str, model_file: str) -> Column:
    """Decode an array of token ids to text.

    This inverts any encoding, up to the model's normalization: U+2581 is decoded as a space.
    Control pieces are skipped, and invalid UTF-8 bytes become U+FFFD. The result is null if the
    array is null or contains a null or out-of-range id.
    """
    decoder = _Decoder(read_tokenizer(model_file))

    @F.arrow_udf("binary")
    def decode_to_bytes(id_lists: pa.Array) -> pa.Array:
        return decoder(id_lists)

    return F.make_valid_utf8(decode_to_bytes(ids).cast("string"))


class _Decoder:
    """Vectorized decoder from lists of token ids to text bytes."""

    def __init__(self, source: bytes):
        model = SentencePieceProcessor(model_proto=source)
        self._surfaces = pa.array(
            [_piece_to_bytes(model, id_) for id_ in range(len(model))]
        )
        self._adds_space = model.normalize("a").startswith(_SPACE)

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.values
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._surfaces)))
        surfaces = self._surfaces.take(pc.if_else(in_range, ids, None))
        texts = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, surfaces), b""
        )
        if self._adds_space:
            stripped = pc.binary_replace_slice(texts, 0, 1, b"")
            texts = pc.if_else(pc.starts_with(texts, " "), stripped, texts)
        return pc.if_else(id_lists.is_null(), None, texts)


def _piece_to_bytes(model: SentencePieceProcessor, id_: int) -> bytes:
    piece = model.id_to_piece(id_)
    if model.is_byte(id_):
        return bytes([int(piece[1:-1], 16)])
    if model.is_unknown(id_):
        return _UNKNOWN_TEXT.encode()
    return b"" if model.is_control(id_) else piece.replace(_SPACE, " ").encode()


class _Encoder:
    def __init__(self, source: bytes):
        self._lattice = PieceLattice(source)
        self._best = lru_cache(_MAX_CACHED_UNITS)(self._packed_best)

    def encode(
        self, texts: list[str], n: int
    ) -> Iterator[tuple[int, int, float, bytes]]:
        """Yield ``(text index, rank, score, ids)`` for the ``n`` best paths of each text."""
        normalized = pa.array(
            map(self._lattice.model.normalize, texts), pa.large_string()
        )
        data, offsets = flatten(normalized)
        bounds = self._lattice.unit_bounds(data, offsets)
        units, unit_indices = dictionary_encode_spans(data, bounds)
        packed = pa.array(list(map(self._best, units)), pa.large_binary())
        headers, _ = flatten(pc.binary_slice(packed, 0, _HEAD_BYTES))
        scores, margins = headers.view("<i8").reshape(-1, 2)[unit_indices].T
        payloads = pc.binary_replace_slice(packed, 0, _HEAD_BYTES, b"")
        best_ids, id_offsets = flatten(payloads.take(unit_indices))

        for row_index, (first, last) in enumerate(
            pairwise(bounds.searchsorted(offsets).tolist())
        ):
            candidates = (
                first + _smallest_n_indices(margins[first:last], n - 1)
            ).tolist()
            fixed_score = int(scores[first:last].sum() - scores[candidates].sum())
            fixed_spans = zip(
                [first] + [i + 1 for i in candidates], candidates + [last]
            )
            fixed_ids = [
                best_ids[id_offsets[start] : id_offsets[end]]
                for start, end in fixed_spans
            ]
            paths = self._lattice.n_best(
                [units[unit_indices[i]].decode() for i in candidates], n
            )
            for rank, (score, path_ids) in enumerate(paths):
                parts = [
                    part for pair in zip(fixed_ids, path_ids + [b""]) for part in pair
                ]
                yield row_index, rank, (fixed_score + score) * SCORE_UNIT, b"".join(
                    parts
                )

    def _packed_best(self, unit: bytes) -> bytes:
        score, margin, ids = self._lattice.best(unit.decode())
        return struct.pack("<qq", score, margin) + ids


def _smallest_n_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the sorted indices of the ``n`` smallest values, breaking ties by lowest index."""
    if n >= len(values):
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, n)[n])
    return np.sort(candidates[values[candidates].argsort(kind="stable")[:n]])
