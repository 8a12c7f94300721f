"""Byte-level BPE helpers: byte-to-Unicode mapping, tokenizer file checks and pre-tokenization."""

import json
import re
from collections.abc import Sequence

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_OTHER, _LETTER, _DIGIT, _BLANK = range(4)
# Suffixes that the byte-level pre-tokenizer attaches to a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Vocabularies map printable bytes to themselves, and all others to code points starting at 256.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_TO_CODEPOINT = {
    byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES))
}
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}


def bytes_to_unicode(word: bytes) -> str:
    """Convert bytes to their string representation in a byte-level vocabulary."""
    return word.decode("latin-1").translate(_BYTE_TO_CODEPOINT)


def unspell(token: str) -> bytes:
    """Convert a vocabulary token back to bytes; the inverse of :func:`bytes_to_unicode`."""
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def is_plain_byte_level(tokenizer_json: bytes) -> bool:
    """Return whether a tokenizer is BPE over all bytes with only this module's pre-tokenization."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    first_characters = {token["content"][0] for token in added_tokens}
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        # Ensures special tokens cannot overlap, so matching them only needs local context.
        and all(
            first_characters.isdisjoint(token["content"][1:]) for token in added_tokens
        )
    )


class WordSplitter:
    """Vectorized pre-tokenizer that finds the word boundaries in a batch of texts.

    A word is a special token, a contraction, or a run of letters, digits, other symbols or
    whitespace; a single space attaches to the following run. These rules only depend on nearby
    characters, so each boundary is determined by the ``context`` bytes on either side of it.
    """

    def __init__(self, special_tokens: Sequence[str]):
        self.specials = {token.encode() for token in special_tokens}
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.context = 16 + max(map(len, self.specials), default=0)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        ascii_classes = [
            _classify_character(chr(codepoint)) for codepoint in range(128)
        ]
        self._byte_kinds = np.array(ascii_classes + [_OTHER] * 128, np.uint8)

    def bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each word's start in the texts delimited by ``offsets``, plus the end offset."""
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        special_spans = self._find_specials(data, offsets)
        # No rule applies across a text or special token boundary.
        is_boundary = np.zeros(len(padded), bool)
        is_boundary[offsets] = is_boundary[special_spans.ravel()] = True
        char_classes = self._kinds(padded)
        is_word_start = is_boundary.copy()
        is_word_start[1:] |= char_classes[1:] != char_classes[:-1]

        is_whitespace = char_classes == _BLANK
        after_whitespace = (
            np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:])
            + 1
        )
        last_whitespace = after_whitespace - 1
        for _ in range(2):
            last_whitespace -= _is_continuation_byte(padded[last_whitespace])
        is_word_start[last_whitespace] = True
        is_word_start[after_whitespace[padded[last_whitespace] == ord(" ")]] = False

        apostrophes = np.flatnonzero((padded == ord("'")) & is_word_start)
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, byte in enumerate(suffix, start=1):
                matches = matches[
                    (padded[matches + i] == byte) & ~is_boundary[matches + i]
                ]
            is_word_start[matches + 1] = False
            is_word_start[matches + 1 + len(suffix)] = True

        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        return np.flatnonzero(is_word_start[: len(data) + 1])

    def _find_specials(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text_offsets = offsets.tolist()
        spans = [
            match.span()
            for start, end in zip(text_offsets, text_offsets[1:])
            for match in self._special.finditer(data.data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kinds(self, padded: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the UTF-8 character it belongs to."""
        char_classes = self._byte_kinds[padded]
        positions = np.flatnonzero(padded >= 0xC0)[:, None] + np.arange(4)
        sequences = padded[positions]
        in_char = _is_continuation_byte(sequences)
        in_char[:, 0] = True
        in_char = np.logical_and.accumulate(in_char, axis=1)
        codes, inverse = np.unique(
            (sequences * in_char).view(np.uint32), return_inverse=True
        )
        code_classes = [
            _classify_character(code.tobytes().decode(errors="replace")[0])
            for code in codes
        ]
        char_classes[positions[in_char]] = np.array(code_classes, np.uint8)[
            inverse.ravel()
        ].repeat(in_char.sum(1))
        return char_classes


def _is_continuation_byte(utf8: np.ndarray) -> np.ndarray:
    return utf8 & 0xC0 == 0x80


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {_LETTER: "a", _DIGIT: "0", _OTHER: "!"}
    matches = (
        char_class
        for char_class, sample in samples.items()
        if len(pre_tokenize(sample + character)) == 1
    )
    return next(matches, _BLANK)
