"""Batch encoding of texts into token ids, packed as little-endian unsigned 32-bit integers."""

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from threadmill.llm.batches import flatten, slice_spans
from threadmill.llm.byte_level import WordSplitter, bytes_to_unicode

ID_BYTES = 4

# In Arrow arrays, a word and its ids take about 45 bytes.
_WORD_CACHE_SIZE = 400_000


def pack_token_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian uint32, the format that training code memory-maps."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes with any ``tokenizers`` file, without added special tokens, truncation or padding."""

    def __init__(self, source: bytes):
        self._tokenizer = Tokenizer.from_buffer(source)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed with :func:`pack_token_ids`."""
        encode = self._tokenizer.encode
        ids = [
            pack_token_ids(encode(text, add_special_tokens=False).ids)
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.large_binary())


class WordEncoder(TextEncoder):
    """A faster, equivalent encoder for plain byte-level BPE. Tokenizes each distinct word once."""

    def __init__(self, source: bytes):
        super().__init__(source)
        special_tokens = self._tokenizer.get_added_tokens_decoder()
        self._splitter = WordSplitter(
            [token.content for token in special_tokens.values()]
        )
        self._special_ids = {
            token.content.encode(): id_ for id_, token in special_tokens.items()
        }
        self._model = self._tokenizer.model
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten(texts)
        bounds = self._splitter.bounds(data, offsets)
        words = slice_spans(data, bounds).dictionary_encode()
        ids, word_offsets = flatten(self._ids_of(words.dictionary).take(words.indices))
        return slice_spans(ids, word_offsets[bounds.searchsorted(offsets)])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words and move them to the front of the LRU cache."""
        positions = pc.index_in(self._words, words)
        is_hit = positions.is_valid()
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_ids = pa.array(
            map(self._encode_word, words.take(miss_indices).to_pylist()),
            pa.large_binary(),
        )
        ids = pa.concat_arrays([self._ids.filter(is_hit), new_ids])
        ids = ids.take(np.concatenate([hit_indices, miss_indices]).argsort())
        retained_indices = pc.indices_nonzero(positions.is_null())[:_WORD_CACHE_SIZE]
        self._words = pa.concat_arrays([words, self._words.take(retained_indices)])
        self._ids = pa.concat_arrays([ids, self._ids.take(retained_indices)])
        return ids

    def _encode_word(self, word: bytes) -> bytes:
        if word in self._special_ids:
            return pack_token_ids([self._special_ids[word]])
        return pack_token_ids(
            [token.id for token in self._model.tokenize(bytes_to_unicode(word))]
        )
