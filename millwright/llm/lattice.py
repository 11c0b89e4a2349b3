"""Segmentation lattice for a batch of texts, with sampling of segmentations without replacement."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from millwright.llm.batches import offsets, find_run_starts, iter_run_bounds

# This byte never occurs in valid UTF-8, so no piece can span two texts.
_TEXT_SEPARATOR = b"\xff"
_CHARACTER_BYTES = np.repeat([1, 2, 3, 4, 1], [0xC0, 0x20, 0x10, 0x08, 0x08])
_PIECE_BITS, _LENGTH_BITS = 20, 12


class PieceTrie(NamedTuple):
    """Byte-level trie of vocabulary pieces. ``moves[256 * node + byte]`` is the child node, or 0 if there is none.

    An out-of-vocabulary character is encoded with ``fallback`` pieces: one per byte if ``bytewise``,
    otherwise one per character. ``within_words`` is true if no piece extends from a word into a following space.
    """

    moves: np.ndarray
    piece_at: np.ndarray
    log_weights: np.ndarray
    fallback: np.ndarray
    bytewise: bool
    within_words: bool


class Sample(NamedTuple):
    """A segmentation with its log-probability and its log inclusion probability for this sample size."""

    pieces: np.ndarray
    log_probability: float
    log_inclusion: float


class _SampledPath(NamedTuple):
    """One random path through all texts: the byte positions it visits and the edge taken at each."""

    places: np.ndarray
    edges: np.ndarray


@dataclass(order=True)
class _Hypothesis:
    """The set of paths that start with ``prefix`` and whose next edge is not in ``barred``.

    ``cost`` is the negated maximum perturbed log-probability of those paths.
    """

    cost: float
    prefix: np.ndarray = field(compare=False)
    barred: tuple[int, ...] = field(compare=False)


class _Edges(NamedTuple):
    """Outgoing edges by byte position. The edges of ``node[position]`` start at ``first[node]``, sorted by length.

    ``log_chance`` is the log-probability of an edge, conditional on reaching its start. Cut points are positions
    that no edge spans. Every path visits them, so the segments between them are processed in parallel.
    """

    node: np.ndarray
    is_cut: np.ndarray
    first: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    log_chance: np.ndarray


class Lattice:
    """Lattice with an edge for each piece match at each byte position. All occurrences of a word share its edges."""

    def __init__(self, trie: PieceTrie, texts: Sequence[bytes]):
        self._starts = offsets([len(text) + 1 for text in texts])
        words, byte_map = _distinct_words(
            _TEXT_SEPARATOR.join([*texts, b""]), self._starts, trie.within_words
        )
        node, is_cut, self._first_edge, self._piece, self._length, self._log_chance = (
            _build_edges(trie, words)
        )
        self._node = node[byte_map]
        self._is_cut = np.append(is_cut[byte_map], True)
        self._cuts = np.flatnonzero(self._is_cut[:-1])

    def sample(
        self, count: int, generators: Sequence[np.random.Generator]
    ) -> list[list[Sample]]:
        """Sample ``count`` distinct segmentations per text (all if it has fewer), using one generator per text."""
        sizes = np.diff(self._starts)
        draws = (
            np.concatenate([rng.random(size) for rng, size in zip(generators, sizes)])
            for _ in range(count)
        )
        walks = list(map(self._walk, draws))
        texts = zip(self._starts.tolist(), (self._starts[1:] - 1).tolist(), generators)
        with np.errstate(divide="ignore", over="ignore"):
            return [self._search(start, end, walks, rng) for start, end, rng in texts]

    def _search(
        self, start: int, end: int, walks: list[_SampledPath], rng: np.random.Generator
    ) -> list[Sample]:
        """Find the paths with the highest Gumbel-perturbed log-probabilities by best-first search (A* sampling).

        The heuristic is exact, so the best hypothesis always expands directly to a complete path by ordinary
        random sampling. Its remaining paths are partitioned by the step at which they diverge from that path.
        Each subset draws its maximum from a Gumbel located at its log-probability, truncated at the parent's maximum.
        """
        agenda = [_Hypothesis(-rng.gumbel(), np.zeros(0, np.int64), ())]
        paths = []
        while agenda and len(paths) < len(walks):
            best = heapq.heappop(agenda)
            depth = len(best.prefix)
            path, alt_log_prob = self._complete(
                best, start, end, walks[len(paths)], rng
            )
            log_probs = self._log_chance[path]
            paths.append((path, log_probs.sum()))
            branch_log_probs = np.log(-np.expm1(log_probs[depth:]))
            branch_log_probs[:1] = alt_log_prob
            log_mass = (log_probs.cumsum() - log_probs)[depth:] + branch_log_probs
            costs = np.log(rng.standard_exponential(len(log_mass))) - log_mass
            # Only the top k hypotheses can matter: one per remaining sample, plus one for the inclusion threshold.
            top_k = min(len(walks) - len(paths) + 1, np.count_nonzero(costs < np.inf))
            for step in costs.argpartition(top_k - 1)[:top_k].tolist():
                barred = (*(best.barred if step == 0 else ()), path[depth + step])
                heapq.heappush(
                    agenda,
                    _Hypothesis(
                        np.logaddexp(best.cost, costs[step]),
                        path[: depth + step],
                        barred,
                    ),
                )
        threshold = -agenda[0].cost if agenda else -np.inf
        return [
            Sample(self._piece[path], log_prob, _log_inclusion(log_prob - threshold))
            for path, log_prob in paths
        ]

    def _complete(
        self,
        hypothesis: _Hypothesis,
        start: int,
        end: int,
        walk: _SampledPath,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, float]:
        """Return a random path of the hypothesis and the log-probability of the remaining edges at its branch point.

        Edges are sampled one at a time until the path joins ``walk``, which supplies the suffix.
        ``walk`` must not have been used for an earlier sample of this text.
        """
        pos = start + int(self._length[hypothesis.prefix].sum())
        steps, alt_log_prob = [], -np.inf
        while pos < end and not (
            steps and walk.places[walk.places.searchsorted(pos)] == pos
        ):
            node = self._node[pos]
            edges = [
                edge
                for edge in range(*self._first_edge[node : node + 2])
                if edge not in hypothesis.barred
            ]
            steps.append(
                edges.pop(
                    (self._log_chance[edges] + rng.gumbel(size=len(edges))).argmax()
                )
            )
            if len(steps) == 1 and edges:
                alt_log_prob = np.logaddexp.reduce(self._log_chance[edges])
            pos += int(self._length[steps[-1]])
        suffix = walk.edges[slice(*walk.places.searchsorted([pos, end]))]
        return (
            np.concatenate([hypothesis.prefix, np.array(steps, np.int64), suffix]),
            alt_log_prob,
        )

    def _walk(self, draws: np.ndarray) -> _SampledPath:
        chosen_edges = np.full(len(draws), -1)
        pos = self._cuts
        while len(pos):
            node, residual = self._node[pos], draws[pos]
            shortest = self._first_edge[node]
            edge = self._first_edge[node + 1] - 1
            residual -= np.exp(self._log_chance[edge])
            pending = np.flatnonzero((residual > 0) & (edge > shortest))
            while len(pending):
                edge[pending] -= 1
                residual[pending] -= np.exp(self._log_chance[edge[pending]])
                pending = pending[
                    (residual[pending] > 0) & (edge[pending] > shortest[pending])
                ]
            chosen_edges[pos] = edge
            pos = pos + self._length[edge]
            pos = pos.compress(~self._is_cut[pos])
        positions = np.flatnonzero(chosen_edges >= 0)
        return _SampledPath(positions, chosen_edges[positions])


def _distinct_words(
    joined: bytes, starts: np.ndarray, split_on_spaces: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of the distinct words, including leading spaces, and each input byte's index into them."""
    is_boundary = np.zeros(len(joined) + 1, bool)
    if split_on_spaces:
        is_space = np.frombuffer(joined, np.uint8) == ord(" ")
        is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[starts] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    word_offsets = np.frombuffer(
        words.dictionary.buffers()[1], np.int64, len(words.dictionary) + 1
    )
    data = np.frombuffer(words.dictionary.buffers()[2], np.uint8, word_offsets[-1])
    shifts = (word_offsets + np.arange(len(word_offsets)))[
        words.indices.to_numpy()
    ] - boundaries[:-1]
    byte_map = np.repeat(shifts, np.diff(boundaries)) + np.arange(len(joined))
    return np.insert(data, word_offsets[1:], ord(_TEXT_SEPARATOR)), byte_map


def _build_edges(trie: PieceTrie, data: np.ndarray) -> _Edges:
    """Build the edges, numbering nodes by distance to the next cut point and summing path weights backwards."""
    positions = np.arange(len(data))
    matches = _find_piece_matches(trie, data)
    max_length = np.zeros(len(data), np.int16)
    for pos, length, _ in matches:
        max_length[pos] = length
    is_cut = np.append(
        True, np.maximum.accumulate(positions + max_length) == positions + 1
    )
    cuts = np.flatnonzero(is_cut)
    distance = np.repeat(cuts[1:], np.diff(cuts)) - positions
    distance = distance.astype(np.min_scalar_type(distance.max()))
    by_distance = np.argsort(distance, kind="stable")
    node = np.empty_like(positions)
    node[by_distance] = positions

    node_shift = _LENGTH_BITS + _PIECE_BITS
    edges = np.concatenate(
        [
            node[pos] << node_shift | piece | length << _PIECE_BITS
            for pos, length, piece in matches
        ]
    )
    edges.sort()
    source = edges >> node_shift
    low_bits = edges.astype(np.int32)
    first_edge = np.append(find_run_starts(source), len(source))
    piece, length = low_bits & ((1 << _PIECE_BITS) - 1), (
        low_bits >> _PIECE_BITS
    ).astype(np.int16)
    log_probs = trie.log_weights.take(piece)
    backward_scores = np.zeros(len(data) + 1)
    for low, high in iter_run_bounds(distance[by_distance]):
        level, pos = slice(first_edge[low], first_edge[high]), by_distance[low:high]
        weight = log_probs[level]
        group = source[level] - low
        weight += backward_scores[pos[group] + length[level]]
        total = _grouped_logsumexp(weight, group, high - low)
        weight -= total[group]
        backward_scores[pos] = total * ~is_cut[pos]
    return _Edges(node, is_cut, first_edge, piece, length, log_probs)


def _find_piece_matches(
    trie: PieceTrie, data: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray | int, np.ndarray]]:
    """Return the positions, lengths and ids of all piece matches in ``data``, shortest first at each position."""
    char_width = _CHARACTER_BYTES[data]
    in_vocab = np.zeros(len(data), bool)
    pos = np.arange(len(data))
    node = trie.moves[data]
    length = 1
    matches = []
    while len(active := np.flatnonzero(node != 0)):
        pos = pos[active]
        node = node[active].astype(np.int64)
        piece = trie.piece_at[node]
        terminal = np.flatnonzero(piece >= 0)
        matches.append((positions := pos[terminal], length, piece[terminal]))
        in_vocab[positions.compress(char_width[positions] == length)] = True
        node = trie.moves[node << 8 | data[length:][pos]]
        length = length + 1
    unknown = np.flatnonzero(~in_vocab)
    return [
        (
            unknown,
            1 if trie.bytewise else char_width[unknown],
            trie.fallback[data[unknown]],
        ),
        *matches,
    ]


def _grouped_logsumexp(
    weights: np.ndarray, group: np.ndarray, num_groups: int
) -> np.ndarray:
    group_max = np.full(num_groups, -np.inf)
    np.maximum.at(group_max, group, weights)
    return group_max + np.log(
        np.bincount(group, np.exp(weights - group_max[group]), num_groups)
    )


def _log_inclusion(margin: float) -> float:
    """Return the log-probability that a Gumbel variable located ``margin`` above the threshold exceeds it."""
    return margin if margin < -30 else np.log(-np.expm1(-np.exp(margin)))
