"""Canonical length-limited Huffman codes over integer symbols, encoded and decoded with numpy."""

from __future__ import annotations

import numpy as np

from pitlake.llm.common import ship_with_tasks

ship_with_tasks(__name__)


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Optimal code length of each symbol under ``max_bits`` (package-merge); 0 for symbols with count 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols need more than {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    level, is_leaf = weights, [np.ones(len(weights), bool)]
    for _ in range(max_bits - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate((weights, packages))
        rank = np.argsort(merged, kind="stable")
        level = merged[rank]
        is_leaf.append(rank < len(weights))
    taken, bits = 2 * len(weights) - 2, np.zeros(len(weights), np.int64)
    for leaf in reversed(is_leaf):
        leaves = int(leaf[:taken].sum())
        bits[:leaves] += 1
        taken = 2 * (taken - leaves)
    lengths[order] = bits
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Canonical code of each symbol: counted up by length, then by symbol."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    top = int(lengths.max(initial=0))
    steps = np.int64(1) << (top - lengths[order].astype(np.int64))
    out = np.zeros(len(lengths), np.int64)
    out[order] = (np.cumsum(steps) - steps) >> (top - lengths[order].astype(np.int64))
    return out


def encode_sequences(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, code: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Encode several sequences, each from a byte boundary on.

    ``starts`` has the first symbol of each sequence and the total at its end.
    Returns the bits, the byte at which each sequence begins (and the total)
    and the bit offset of every symbol.
    """
    bits = lengths[symbols].astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(bits)))
    own_bytes = (ends[starts[1:]] - ends[starts[:-1]] + 7) // 8
    first_byte = np.concatenate(([0], np.cumsum(own_bytes)))
    at = ends[:-1] + np.repeat(8 * first_byte[:-1] - ends[starts[:-1]], np.diff(starts))
    word, shift = at >> 5, 64 - (at & 31) - bits
    value = code[symbols].astype(np.uint64) << shift.astype(np.uint64)
    n = int(first_byte[-1]) // 4 + 3
    # Codes don't overlap, so adding them sets their bits; sums stay under 2**32, exact in a double.
    high = np.bincount(word, (value >> np.uint64(32)).astype(np.float64), n)
    low = np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
    return (high + low).astype(np.uint32).astype(">u4").tobytes()[: int(first_byte[-1])], first_byte, at


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbol and length for every bit pattern of the longest length, and that length."""
    top = max(1, int(lengths.max(initial=0)))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = np.int64(1) << (top - lengths[order].astype(np.int64))
    symbols, sizes = np.zeros(1 << top, np.uint32), np.ones(1 << top, np.uint8)
    symbols[: spans.sum()] = np.repeat(order, spans)
    sizes[: spans.sum()] = np.repeat(lengths[order], spans)
    return symbols, sizes, top


def decode_blocks(data: bytes, block_bits: np.ndarray, block_symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Decode independent blocks side by side: a table look-up per step yields the next symbol of every block.

    ``block_bits`` has each block's bit offset, ``block_symbols`` its number of symbols.
    """
    symbols, sizes, top = decoding_table(lengths)
    raw = np.frombuffer(data + b"\0" * 8, np.uint8).astype(np.uint32)
    window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
    first = np.concatenate(([0], np.cumsum(block_symbols)))
    out = np.empty(int(first[-1]), np.uint32)
    longest_first = np.argsort(-block_symbols, kind="stable")
    at, to, left = block_bits[longest_first].astype(np.int64), first[:-1][longest_first], -block_symbols[longest_first]
    for step in range(int(block_symbols.max(initial=0))):
        live = int(np.searchsorted(left, -step, "left"))  # blocks with more symbols than steps so far
        here = at[:live]
        pattern = (window[here >> 3] >> (32 - top - (here & 7)).astype(np.uint32)) & np.uint32((1 << top) - 1)
        out[to[:live] + step] = symbols[pattern]
        at[:live] += sizes[pattern]
    return out
