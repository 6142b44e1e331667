"""Multi-pattern substring search using a suffix array."""

import numpy as np

from milemarker.llm.batches import concat_ranges


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the byte offsets of all suffixes, sorted by their first ``depth`` bytes.

    Each pass packs as many ranks from the previous pass as fit into one sort key, so two or three
    sorts are enough.
    """
    rank = np.cumsum(np.bincount(text, minlength=256) > 0)[text]
    prefix_length = 1
    while True:
        bits_per_rank = int(rank.max(initial=1)).bit_length()
        sort_key = np.zeros(len(text), np.int64)
        for slot in range(63 // bits_per_rank):
            shifted_rank = rank[slot * prefix_length :]
            sort_key <<= bits_per_rank
            sort_key[: len(shifted_rank)] |= shifted_rank
        prefix_length *= 63 // bits_per_rank
        if prefix_length >= depth:
            return np.argsort(sort_key)
        rank = np.unique(sort_key, return_inverse=True)[1] + 1


class Patterns:
    """Non-empty byte patterns prepared for binary search in a suffix array."""

    def __init__(self, patterns: list[bytes]) -> None:
        self._depth = max(map(len, patterns))
        self._lowest = np.array(patterns, f"S{self._depth}")
        self._highest = np.array(
            [pattern.ljust(self._depth, b"\xff") for pattern in patterns]
        )

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start offset of every match.

        The last byte of ``text`` must not appear in any pattern.
        """
        suffix_offsets = suffix_array(text, self._depth)
        padded = np.append(text, np.zeros(self._depth, np.uint8))
        suffixes = np.ndarray(len(text), self._lowest.dtype, padded, strides=(1,))[
            suffix_offsets
        ]
        lower_bounds = np.searchsorted(suffixes, self._lowest)
        counts = np.searchsorted(suffixes, self._highest, side="right") - lower_bounds
        pattern_indices = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        return (
            pattern_indices,
            suffix_offsets.astype(np.int32)[concat_ranges(lower_bounds, counts)],
        )
