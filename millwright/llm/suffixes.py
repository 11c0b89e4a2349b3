"""Suffix arrays and Burrows-Wheeler transforms of shards.

A shard is an array of positive symbols in which each text is terminated by 0. Every terminator is treated
as a unique sentinel, so common prefixes never cross text boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from millwright.llm.batches import offsets


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order. Each pass packs as many previous ranks as fit in an int64 key."""
    size = len(symbols)
    positions = np.arange(size)
    pos_bits = (size - 1).bit_length()
    rank = _with_unique_sentinels(symbols)
    sorted_depth = 1
    while True:
        rank_bits = max(1, int(rank.max()).bit_length())
        ranks_per_key = (63 - pos_bits) // rank_bits
        key = rank.copy()
        for step in range(
            sorted_depth, sorted_depth * max(ranks_per_key, 2), sorted_depth
        ):
            key <<= rank_bits
            key[:-step] |= rank[step:]
        order = (
            np.sort(key << pos_bits | positions) & ((1 << pos_bits) - 1)
            if ranks_per_key >= 2
            else np.argsort(key)
        )
        rank[order] = _dense_ranks(_change_mask(key[order]))
        if rank[order[-1]] == size - 1:
            return order
        sorted_depth *= max(ranks_per_key, 2)


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with its predecessor, plus a trailing 0.

    Intended for short texts.
    """
    lengths = np.zeros(len(order) + 1, np.int32)
    rows = np.arange(1, len(order))
    prev_pos = order[:-1]
    curr_pos = order[1:]
    while len(rows):
        curr_symbols = symbols[curr_pos]
        match_idx = np.flatnonzero(
            (symbols[prev_pos] == curr_symbols) & (curr_symbols != 0)
        )
        rows = rows[match_idx]
        prev_pos = prev_pos[match_idx] + 1
        curr_pos = curr_pos[match_idx] + 1
        lengths[rows] += 1
    return lengths


def merge_transforms(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several Burrows-Wheeler transforms by the first ``depth`` symbols of their suffixes.

    Returns the global row indices in merged order, and the length of a common prefix between each row and
    the next. That length equals ``depth`` if and only if their first ``depth`` symbols match. Otherwise it
    is at least half the length of their longest common prefix.

    Uses the interleave refinement of Holt and McMillan. Rows are first grouped into blocks by their first
    symbol. Each pass then splits a block by the blocks its rows map to under their own transform's inverse
    LF mapping (psi), doubling the stride each time. Rows within a shard stay sorted throughout, so a pass
    only merges sorted runs and never sorts suffixes or reads the texts.
    """
    shard_offsets = offsets([len(transform) for transform in transforms])
    psi = np.concatenate(
        [
            offset + np.argsort(bwt, kind="stable")
            for offset, bwt in zip(shard_offsets, transforms)
        ]
    )
    first_symbols = _with_unique_sentinels(np.concatenate(transforms)[psi])
    block_ids = np.zeros_like(first_symbols)
    prefix_lengths = np.zeros(len(first_symbols) - 1, np.int32)

    def refine_blocks(secondary_key: np.ndarray, n_symbols: int) -> np.ndarray:
        key = block_ids << 32 | secondary_key
        # NumPy's stable sort of wide integers detects the sorted runs and merges them.
        interleave = np.argsort(key, kind="stable")
        is_boundary = _change_mask(key[interleave])
        block_ids[interleave] = _dense_ranks(is_boundary)
        np.add(prefix_lengths, ~is_boundary * np.int32(n_symbols), out=prefix_lengths)
        return interleave

    interleave, jump_table, stride = refine_blocks(first_symbols, 1), psi, 1
    for bit in f"{depth:b}"[1:]:
        interleave, jump_table, stride = (
            refine_blocks(block_ids[jump_table], stride),
            jump_table[jump_table],
            2 * stride,
        )
        if bit == "1":
            interleave, jump_table, stride = (
                refine_blocks(first_symbols[jump_table], 1),
                psi[jump_table],
                stride + 1,
            )
    return interleave, prefix_lengths


def _with_unique_sentinels(symbols: np.ndarray) -> np.ndarray:
    sentinel_positions = np.flatnonzero(symbols == 0)
    remapped = symbols.astype(np.int64) + (len(sentinel_positions) - 1)
    remapped[sentinel_positions] = np.arange(len(sentinel_positions))
    return remapped


def _change_mask(values: np.ndarray) -> np.ndarray:
    return values[1:] != values[:-1]


def _dense_ranks(changes: np.ndarray) -> np.ndarray:
    ranks = np.zeros(len(changes) + 1, np.int64)
    ranks[1:] = changes
    return np.cumsum(ranks, out=ranks)
