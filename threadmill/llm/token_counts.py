"""Exact token counts from a finite-state tokenizer, for texts of any length.

Texts are split into chunks at fixed byte offsets, even inside a word or a character. Each chunk is
processed independently, once per possible transducer entry state, to build a *state map* from entry
state to exit state and emitted token count. Composing these maps is associative, so a parallel
prefix scan finds the actual state and count after every chunk in a logarithmic number of steps.

A state is a suffix of the bytes read so far, so at a given offset it is identified by its length.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.llm.batches import (
    WorkerCache,
    dictionary_encode_spans,
    flatten,
    slice_batches,
    read_tokenizer,
)
from threadmill.llm.byte_level import WordSplitter, is_plain_byte_level
from threadmill.llm.text import text_or_empty
from threadmill.llm.transducer import Transducer, max_state_bytes
from threadmill.sources.scratch import create_snapshot

CHUNK_BYTES = 16 * 2**10

_CHUNK_KEY_COLUMNS = ("serial", "doc_id", "n_bytes", "chunk")
_STATE_MAP_TYPE = pa.map_(
    pa.int32(), pa.struct([("state", pa.int32()), ("tokens", pa.int64())])
)


def count_tokens(
    documents: DataFrame, tokenizer_file: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, matching the ``tokenizers`` library.

    A special token in the text counts as one token, and none are added. Null and empty texts have
    zero tokens, and invalid UTF-8 is replaced with U+FFFD. Rows with null or duplicate ids are
    counted separately. Other columns are ignored, and empty input produces empty output.
    ``chunk_bytes`` bounds the working memory for long texts and never affects the counts. The
    tokenizer must be plain byte-level BPE.
    """
    running_counts = running_token_counts(documents, tokenizer_file, chunk_bytes)
    return running_counts.filter("bytes_read = n_bytes").drop("bytes_read")


def running_token_counts(
    documents: DataFrame, tokenizer_file: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``(doc_id, n_bytes, bytes_read, n_tokens)`` for every chunk.

    ``n_tokens`` is the cumulative count of finalized tokens, which shows where a long text exceeds
    a token budget. See :func:`count_tokens` for edge cases.
    """
    tokenizer_json = read_tokenizer(tokenizer_file)
    if not is_plain_byte_level(tokenizer_json):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    state_maps = create_snapshot(
        _build_state_maps(documents, tokenizer_json, chunk_bytes),
        last_chunk=F.max("chunk"),
    )
    is_multi_chunk = F.col("n_bytes") > chunk_bytes
    scanned = _prefix_scan(
        state_maps.rows.filter(is_multi_chunk), state_maps.measures["last_chunk"] or 0
    )
    return scanned.unionByName(state_maps.rows.filter(~is_multi_chunk)).select(
        "doc_id",
        "n_bytes",
        F.least((F.col("chunk").cast("long") + 1) * chunk_bytes, "n_bytes").alias(
            "bytes_read"
        ),
        F.col("moves")[0]["tokens"].alias("n_tokens"),
    )


def _prefix_scan(state_maps: DataFrame, last_chunk: int) -> DataFrame:
    """Compose each state map with all preceding ones, doubling the stride at every step."""
    document_window = Window.partitionBy("serial").orderBy("chunk")
    composed = F.coalesce(
        _compose_state_maps(F.col("earlier"), F.col("moves")), "moves"
    )
    for step in range(last_chunk.bit_length()):
        state_maps = state_maps.withColumn(
            "earlier", F.lag("moves", 2**step).over(document_window)
        )
        state_maps = state_maps.select(*_CHUNK_KEY_COLUMNS, composed.alias("moves"))
    return state_maps


def _compose_state_maps(first: Column, second: Column) -> Column:
    def compose_transition(_entry_state: Column, transition: Column) -> Column:
        next_transition = second[transition["state"]]
        return next_transition.withField(
            "tokens", transition["tokens"] + next_transition["tokens"]
        )

    return F.transform_values(first, compose_transition)


def _build_state_maps(
    documents: DataFrame, tokenizer_json: bytes, chunk_bytes: int
) -> DataFrame:
    """Build one state map per chunk. The row id ``serial`` is stable only once materialized."""
    max_buffered = max_state_bytes(tokenizer_json)
    special_tokens = [
        token["content"] for token in json.loads(tokenizer_json)["added_tokens"]
    ]
    overlap = max_buffered + 2 * WordSplitter(special_tokens).context
    texts = documents.select(
        F.monotonically_increasing_id().alias("serial"),
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(text_or_empty()).cast("binary").alias("utf8"),
    )
    n_bytes = F.length("utf8")
    starts = F.sequence(F.lit(0), F.greatest(n_bytes - 1, F.lit(0)), F.lit(chunk_bytes))
    left_overlap = F.least("start", F.lit(overlap))
    chunks = texts.select("*", F.posexplode(starts).alias("chunk", "start")).select(
        "serial",
        "doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        "chunk",
        left_overlap.alias("lead"),
        F.substring(
            "utf8",
            F.col("start") - left_overlap + 1,
            left_overlap + chunk_bytes + overlap,
        ).alias("window"),
    )
    transducer = WorkerCache(documents.sparkSession, tokenizer_json, Transducer)

    def compute_state_maps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "window"):
            state_maps = list(
                _iter_chunk_state_maps(
                    transducer.get(), batch, chunk_bytes, max_buffered
                )
            )
            yield batch.select(_CHUNK_KEY_COLUMNS).append_column(
                "moves", pa.array(state_maps, _STATE_MAP_TYPE)
            )

    key_ddl = chunks.select(*_CHUNK_KEY_COLUMNS).schema.toNullable().toDDL()
    return chunks.mapInArrow(
        compute_state_maps,
        f"{key_ddl}, moves map<int, struct<state: int, tokens: bigint>>",
    )


def _iter_chunk_state_maps(
    transducer: Transducer, batch: pa.RecordBatch, chunk_bytes: int, max_buffered: int
) -> Iterator[list[tuple[int, tuple[int, int]]]]:
    """Yield each chunk's state map. Word boundaries reset the state, so all runs converge there."""
    data, offsets = flatten(batch["window"])
    bounds = transducer.splitter.bounds(data, offsets)
    words, word_indices = dictionary_encode_spans(data, bounds)
    counts = np.fromiter(map(transducer.count, words), np.int64, len(words))
    cumulative_tokens = np.concatenate([[0], counts[word_indices].cumsum()])
    text = data.tobytes()

    def locate_splits(split_offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, word index)`` per split, moving any inside a special token to its end."""
        for offset, word_idx in zip(
            split_offsets.tolist(),
            (bounds.searchsorted(split_offsets, "right") - 1).tolist(),
        ):
            start = bounds[word_idx]
            if (
                start < offset
                and text[start : bounds[word_idx + 1]] in transducer.splitter.specials
            ):
                offset = bounds[word_idx + 1]
                word_idx = word_idx + 1
            yield offset, word_idx

    starts = offsets[:-1] + batch["lead"].to_numpy()
    ends = np.minimum(starts + chunk_bytes, offsets[1:])
    for (start, first_word), (end, last_word) in zip(
        locate_splits(starts), locate_splits(ends)
    ):
        offset_in_word = start - bounds[first_word]
        entry_states = [
            state
            for state in range(min(offset_in_word, max_buffered) + 1)
            if transducer.is_state(text[start - state : start])
        ]
        if first_word == last_word:
            yield [
                (state, transducer.run(text[start - state : end], False))
                for state in entry_states
            ]
            continue
        first_full_word = first_word + 1 if offset_in_word else first_word
        exit_state, tail_count = transducer.run(text[bounds[last_word] : end], False)
        remaining_count = (
            cumulative_tokens[last_word]
            - cumulative_tokens[first_full_word]
            + tail_count
        )
        head_counts = [
            transducer.run(text[start - state : bounds[first_full_word]], True)[1]
            for state in entry_states
        ]
        yield [
            (state, (exit_state, count + remaining_count))
            for state, count in zip(entry_states, head_counts)
        ]
