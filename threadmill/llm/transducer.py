"""A byte-level BPE tokenizer compiled into a deterministic transducer that counts tokens."""

import json
from collections import defaultdict
from functools import lru_cache
from itertools import accumulate

from tokenizers import Tokenizer

from threadmill.llm.byte_level import WordSplitter, bytes_to_unicode, unspell

# A transition takes about 170 bytes. Above this limit, the table is cleared and rebuilt lazily.
_MAX_TRANSITIONS = 600_000
_ENCODING_CACHE_SIZE = 50_000


def max_state_bytes(source: bytes) -> int:
    """Return an upper bound on the number of bytes buffered in any state of this tokenizer.

    Later text can change earlier tokens only through a chain of merges of increasing rank, each
    extending one token further left. ``chain_lengths`` holds the longest chain ending in each token.
    """
    model = json.loads(source)["model"]
    chain_lengths: dict[str, int] = defaultdict(int)
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        chain_lengths[left] = max(chain_lengths[left], chain_lengths[right] + len(left))
        chain_lengths[left + right] = max(
            chain_lengths[left + right], chain_lengths[left]
        )
    return max(chain_lengths.values(), default=0) + max(map(len, model["vocab"]))


class Transducer:
    """Reads a word byte by byte, emitting a token count on each transition.

    A state is the bytes buffered because later input could still change their tokenization. The
    buffer is flushed at the end of a word. The state space is finite but very large, so transitions
    are compiled on first use, as in a regex engine's lazy DFA.
    """

    def __init__(self, source: bytes):
        tokenizer = Tokenizer.from_buffer(source)
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        tokens = map(unspell, tokenizer.get_vocab().keys() - special_tokens)
        self.splitter = WordSplitter(special_tokens)
        self._model = tokenizer.model
        self._unfinished = {
            token[:end] for token in tokens for end in range(len(token))
        }
        self._token_ends = lru_cache(_ENCODING_CACHE_SIZE)(self._find_token_ends)
        self._clear()

    def run(self, text: bytes, ends_word: bool) -> tuple[int, int]:
        """Consume ``text`` from the start state and return ``(bytes buffered, tokens emitted)``.

        Consuming a state's buffered bytes leads to that state and emits nothing, so a run can be
        resumed from any state by prepending those bytes.
        """
        if len(self._table) > _MAX_TRANSITIONS:
            self._clear()
        table, row_offset, total = self._table, 0, 0
        for byte in text:
            row_offset, emitted = table.get(row_offset + byte) or self._compile(
                row_offset, byte
            )
            total += emitted
        state = row_offset >> 8
        return (
            (0, total + self._flushed[state])
            if ends_word
            else (len(self._held[state]), total)
        )

    def count(self, word: bytes) -> int:
        """Return the number of tokens in a complete word."""
        return (
            1 if word in self.splitter.specials else self.run(word, ends_word=True)[1]
        )

    def is_state(self, buffered: bytes) -> bool:
        """Return whether the transducer can buffer all of these bytes without emitting a token."""
        row_offset = 0
        for byte in buffered:
            row_offset, emitted = self._table.get(row_offset + byte) or self._compile(
                row_offset, byte
            )
            if emitted:
                return False
        return True

    def _compile(self, row_offset: int, byte: int) -> tuple[int, int]:
        text = self._held[row_offset >> 8] + bytes([byte])
        # For any continuation, some token starts at one of these offsets, and the text before it is
        # encoded independently. Tokens common to all of those encodings are final.
        candidate_starts = [
            pos for pos in range(len(text) + 1) if text[pos:] in self._unfinished
        ]
        finalized_ends = set(self._token_ends(text[: candidate_starts[0]]))
        for pos in candidate_starts[1:]:
            if finalized_ends:
                finalized_ends.intersection_update(self._token_ends(text[:pos]))
        transition = self._row_of(text[max(finalized_ends, default=0) :]), len(
            finalized_ends
        )
        self._table[row_offset + byte] = transition = self._moves.setdefault(
            transition, transition
        )
        return transition

    def _row_of(self, buffered: bytes) -> int:
        """Return a state's transition table offset (``256 * n`` for state ``n``), adding it if new."""
        if buffered not in self._rows:
            self._rows[buffered] = len(self._held) << 8
            self._held.append(buffered)
            self._flushed.append(len(self._token_ends(buffered)))
        return self._rows[buffered]

    def _find_token_ends(self, text: bytes) -> tuple[int, ...]:
        return tuple(
            accumulate(
                [
                    len(token.value)
                    for token in self._model.tokenize(bytes_to_unicode(text))
                ]
            )
        )

    def _clear(self) -> None:
        self._table: dict[int, tuple[int, int]] = {}
        self._moves: dict[tuple[int, int], tuple[int, int]] = {}
        self._rows, self._held, self._flushed = {b"": 0}, [b""], [0]
