"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Sorted suffixes that share a prefix form a longest-common-prefix (LCP) interval, and these intervals
nest into a tree. An interval's prefix can't be extended to the right. It is a maximal repeat if it
can't be extended to the left either, i.e. if its suffixes are not all preceded by the same byte.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Sentinel for the preceding byte: the suffix starts a text, or the preceding bytes differ.
LEFT_DIVERSE = -1


class Repeat(NamedTuple):
    """A maximal repeat: its length, and the indexes of all the suffixes that begin with it."""

    length: int
    suffixes: list[int]


def iter_maximal_repeats(
    suffixes: Sequence[bytes], prev_bytes: Sequence[int], min_length: int
) -> Iterator[Repeat]:
    """Yield maximal repeats by traversing the LCP interval tree bottom-up with a stack."""
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp_array = [
        _common_prefix_length(suffixes[a], suffixes[b])
        for a, b in pairwise(suffix_array)
    ]

    stack = [(0, 0, LEFT_DIVERSE)]
    for rank, (suffix_idx, lcp) in enumerate(zip(suffix_array, [*lcp_array, 0])):
        left_bound = rank
        prev_byte = prev_bytes[suffix_idx]
        while stack and stack[-1][0] >= lcp:
            length, left_bound, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else LEFT_DIVERSE
            if length > lcp and length >= min_length and prev_byte == LEFT_DIVERSE:
                yield Repeat(length, suffix_array[left_bound : rank + 1])
        stack.append((lcp, left_bound, prev_byte))


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (diff_bits.bit_length() + 7) // 8
