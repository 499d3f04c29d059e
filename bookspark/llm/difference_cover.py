"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Three symbol ranks must fit in one 63-bit sort key.
MAX_SYMBOLS = 3_000_000

_COMPARED_BYTES = 2**20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start of each suffix in sorted order; ``symbols`` are small positive integers."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"Cannot sort the suffixes of {size} symbols at once")
    if size < 2:
        return np.arange(size)
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = padded.max() + 1
    pairs = padded[:-1] * base + padded[1:]

    # An empty sentinel suffix ends the mod-1 class, so comparisons never run into the mod-2 class.
    mod1_positions = np.arange(1, size + 1, 3)
    sample = np.concatenate([mod1_positions, np.arange(2, size, 3)])
    order = _sort_sample_suffixes(pairs[sample] * base + padded[sample + 2])
    sorted_sample = sample[order]
    rank = np.zeros(size + 3, np.int64)
    rank[sorted_sample] = np.arange(1, len(sample) + 1)
    if mod1_positions[-1] == size:
        order = order[1:]
        sorted_sample = sorted_sample[1:]

    # After one or two symbols, a mod-0 suffix and a sample suffix both reach ranked positions.
    mod1_keys = padded[:size] * (size + 1) + rank[1 : size + 1]
    mod2_keys = pairs[:size] * (size + 1) + rank[2 : size + 2]
    sorted_mod0 = 3 * np.argsort(mod1_keys[::3])
    is_mod1 = order < len(mod1_positions)
    mod0_ranks = (
        np.arange(len(sorted_mod0))
        + np.searchsorted(
            mod1_keys[sorted_sample.compress(is_mod1)], mod1_keys[sorted_mod0]
        )
        + np.searchsorted(
            mod2_keys[sorted_sample.compress(~is_mod1)], mod2_keys[sorted_mod0]
        )
    )
    merged = np.full(size, -1)
    merged[mod0_ranks] = sorted_mod0
    merged[np.flatnonzero(merged < 0)] = sorted_sample
    return merged


def _sort_sample_suffixes(triples: np.ndarray) -> np.ndarray:
    """Sort the sampled triples, recursing on the string of their ranks if there are ties."""
    order = np.argsort(triples)
    sorted_ranks = np.cumsum(np.diff(triples[order], prepend=-1) > 0)
    if sorted_ranks[-1] == len(triples):
        return order
    ranks = np.empty_like(sorted_ranks)
    ranks[order] = sorted_ranks
    return build_suffix_array(ranks)


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted start positions of ``length``-byte substrings that occur more than once.

    Substrings that cross a boundary in ``offsets`` are ignored. Suffixes with a common prefix are
    adjacent in the suffix array, so only adjacent suffixes are compared.
    """
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    suffixes = build_suffix_array(data.astype(np.int64) + 1)
    suffixes = suffixes.compress((remaining_bytes >= length)[suffixes])
    windows = sliding_window_view(data, length)
    chunk_size = max(_COMPARED_BYTES // length, 1)
    is_repeated = np.zeros(len(data), bool)
    for start in range(0, len(suffixes), chunk_size):
        chunk = suffixes[start : start + chunk_size + 1]
        prefixes = windows[chunk]
        equals_next = (prefixes[1:] == prefixes[:-1]).all(axis=1)
        is_repeated[chunk[1:][equals_next]] = is_repeated[chunk[:-1][equals_next]] = (
            True
        )
    return np.flatnonzero(is_repeated)
