"""SentencePiece segmentation lattice with Viterbi and n-best path search."""

import heapq
import math
from collections.abc import Iterable
from itertools import count, pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
from sentencepiece import SentencePieceProcessor

from threadmill.llm.token_ids import pack_token_ids

# Scores are integer multiples of this unit, so sums and ties between paths are exact.
SCORE_UNIT = 2**-20
# The margin reported when there is no second-best path.
MAX_MARGIN = 2**60

# As in SentencePiece, an out-of-vocabulary character scores this far below the rarest piece.
_UNKNOWN_PENALTY = 10
_UNREACHABLE_SCORE = -2 * MAX_MARGIN

# (length in characters, score, packed token ids)
Edge = tuple[int, int, bytes]


def piece_scores(model: SentencePieceProcessor) -> dict[int, float]:
    """Return the log-probability of each non-reserved piece, keyed by id.

    A unigram model stores these directly. A BPE model stores only integer merge ranks, which follow
    frequency, so its probabilities are estimated using Zipf's law.
    """
    reserved_checks = model.is_control, model.is_unknown, model.is_unused, model.is_byte
    ids = [
        id_
        for id_ in range(len(model))
        if not any(check(id_) for check in reserved_checks)
    ]
    model_scores = {id_: model.get_score(id_) for id_ in ids}
    if not all(score.is_integer() for score in model_scores.values()):
        return model_scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
    return {
        id_: -math.log(rank * harmonic_sum) for rank, id_ in enumerate(ids, start=1)
    }


class PieceLattice:
    """A lattice whose nodes are character boundaries and whose edges are pieces.

    Every path passes through any boundary that no piece can span. The segments between those
    boundaries are called *units* and can be searched independently.
    """

    def __init__(self, source: bytes):
        self.model = model = SentencePieceProcessor(model_proto=source)
        scores = {
            id_: round(score / SCORE_UNIT) for id_, score in piece_scores(model).items()
        }
        pieces = {model.id_to_piece(id_): id_ for id_ in scores}
        self._matcher = ahocorasick.Automaton()
        for piece, id_ in pieces.items():
            self._matcher.add_word(
                piece, (len(piece), scores[id_], pack_token_ids([id_]))
            )
        self._matcher.make_automaton()
        self._characters = {piece for piece in pieces if len(piece) == 1}
        self._unknown_score = min(scores.values()) - round(
            _UNKNOWN_PENALTY / SCORE_UNIT
        )
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._spanned = np.zeros((256, 256), bool)
        self._spanned[:, 0x80:0xC0] = True
        for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
            self._spanned[pair] = True

    def unit_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the unit boundaries in the normalized UTF-8 texts delimited by ``offsets``."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def best(self, unit: str) -> tuple[int, int, bytes]:
        """Return the Viterbi path's score, its margin over the second-best path, and its ids."""
        forward = [0] + [_UNREACHABLE_SCORE] * len(unit)
        second_best, best_edges = forward.copy(), {}
        for end_index, edge in self._edges(unit):
            node = end_index + 1
            score = forward[node - edge[0]] + edge[1]
            if score > forward[node]:
                forward[node], second_best[node], best_edges[node] = (
                    score,
                    forward[node],
                    edge,
                )
            elif score > second_best[node]:
                second_best[node] = score
        node, margin, path = len(unit), MAX_MARGIN, []
        while node:
            # Traced backward, the second-best path takes exactly one suboptimal edge.
            margin = min(margin, forward[node] - second_best[node])
            length, _, ids = best_edges[node]
            path.append(ids)
            node -= length
        return forward[-1], margin, b"".join(reversed(path))

    def n_best(self, units: list[str], n: int) -> list[tuple[int, list[bytes]]]:
        """Return the ``n`` best paths through the concatenated units as ``(score, ids per unit)``.

        A* runs backward from the last node. Its heuristic is the forward Viterbi score, which is
        exact, so complete paths are dequeued in score order.
        """
        incoming: list[list[Edge]] = [[]]
        node_to_unit = [0]
        for unit_index, unit in enumerate(units):
            incoming += self._arriving(unit)
            node_to_unit += [unit_index] * len(unit)
        forward = _forward_scores(incoming)
        # Break ties in favor of the node nearest the start, so they do not widen the search.
        counter = count()
        queue = [(-forward[-1], len(incoming) - 1, next(counter), 0, None)]
        paths = []
        while queue and len(paths) < n:
            _, node, _, suffix_score, suffix = heapq.heappop(queue)
            for length, score, ids in incoming[node]:
                start = node - length
                total = suffix_score + score
                path = (node_to_unit[node], ids, suffix)
                estimate = forward[start] + total
                heapq.heappush(queue, (-estimate, start, next(counter), total, path))
            if not node:
                ids_by_unit: list[list[bytes]] = [[] for _ in units]
                while suffix:
                    unit_index, ids, suffix = suffix
                    ids_by_unit[unit_index].append(ids)
                paths.append((suffix_score, [b"".join(ids) for ids in ids_by_unit]))
        return paths

    def _arriving(self, unit: str) -> list[list[Edge]]:
        """Return the edges that end at each character of the unit."""
        incoming: list[list[Edge]] = [[] for _ in unit]
        for end_index, edge in self._edges(unit):
            incoming[end_index].append(edge)
        return incoming

    def _edges(self, unit: str) -> Iterable[tuple[int, Edge]]:
        """Return ``(last character index, edge)`` pairs, ordered by index, then longest first."""
        matches = self._matcher.iter(unit)
        if self._characters.issuperset(unit):
            return matches
        unknown_edges = [
            (index, (1, self._unknown_score, self._unknown(character)))
            for index, character in enumerate(unit)
            if character not in self._characters
        ]
        return heapq.merge(matches, unknown_edges, key=itemgetter(0))

    def _unknown(self, character: str) -> bytes:
        if self.model.is_byte(self._byte_ids[0]):
            return pack_token_ids([self._byte_ids[byte] for byte in character.encode()])
        return pack_token_ids([self.model.unk_id()])


def _forward_scores(incoming: list[list[Edge]]) -> list[int]:
    """Return the score of the best path from the first node to each node."""
    forward = [0]
    for edges in incoming[1:]:
        forward.append(max([forward[-length] + score for length, score, _ in edges]))
    return forward
