"""Case-insensitive tokenization of texts into arrays of characters, words and word n-grams."""

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from paperlake.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    splitmix64,
    iter_chunk_bounds,
    concat_ranges,
    span_hashes,
)

CharPredicate = Callable[[str], bool]


def is_alphanumeric(character: str) -> bool:
    """Return whether the character is a letter, a digit, or a combining mark such as an accent."""
    return unicodedata.category(character)[0] in "LMN"


def is_visible(character: str) -> bool:
    """Return whether the character is not whitespace."""
    return not character.isspace()


def decode_code_points(texts: pa.Array) -> Ragged:
    """Decode each text to code points and append a newline. Invalid UTF-8 becomes U+FFFD."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    decoded = [text.decode(errors="replace") + "\n" for text in encoded]
    values = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    return Ragged(values, sizes_to_offsets([len(text) for text in decoded]))


def split_into_chunks(code_points: Ragged) -> Iterator[Ragged]:
    """Split long texts after spaces or newlines. Each chunk has every row, even if it is empty."""
    start = 0
    for scan_start, scan_end in list(iter_chunk_bounds(len(code_points.values)))[:-1]:
        separators = np.flatnonzero(
            np.isin(code_points.values[scan_start:scan_end], (ord(" "), ord("\n")))
        )
        if len(separators):
            end = scan_start + separators[-1] + 1
            yield code_points.between(start, end)
            start = end
    yield code_points.between(start, len(code_points.values))


def apply_in_chunks(texts: pa.Array, func: Callable[[Ragged], Ragged]) -> Ragged:
    """Apply `func` to the code points chunk by chunk, and concatenate the results per text."""
    values, bounds = zip(*map(func, split_into_chunks(decode_code_points(texts))))
    return Ragged(np.concatenate(values), sum(bounds))


def map_characters(code_points: Ragged, func: Callable[[str], int]) -> Ragged:
    """Map each character to an integer, calling `func` only once per distinct character."""
    codes = code_points.values
    distinct_codes = [*range(128), *np.unique(codes[codes >= 128]).tolist()]
    lookup_table = np.zeros(distinct_codes[-1] + 1, np.uint32)
    lookup_table[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return Ragged(lookup_table.take(codes), code_points.bounds)


def lowercase_and_mask(code_points: Ragged, predicate: CharPredicate) -> Ragged:
    """Lowercase the characters, replacing those that fail `predicate` with 0."""
    return map_characters(
        code_points, lambda c: ord(c.lower()[0]) if predicate(c) else 0
    )


def find_word_spans(masked_chars: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words in the output of `lowercase_and_mask`."""
    boundaries = np.flatnonzero(np.diff(masked_chars.values != 0, prepend=False))
    return boundaries[::2], boundaries[1::2]


def word_hashes(
    texts: pa.Array, is_word_char: CharPredicate = is_alphanumeric
) -> Ragged:
    """Return a 64-bit hash per word of each text. A word is a run of `is_word_char` characters."""

    def hash_chunk(code_points: Ragged) -> Ragged:
        masked_chars = lowercase_and_mask(code_points, is_word_char)
        starts, ends = find_word_spans(masked_chars)
        hashes = splitmix64(span_hashes(masked_chars.values, starts, ends))
        return Ragged(hashes, np.searchsorted(starts, masked_chars.bounds))

    return apply_in_chunks(texts, hash_chunk)


def hash_ngrams(words: Ragged, ngram_size: int, at_least_one: bool = False) -> Ragged:
    """Hash every sequence of `ngram_size` consecutive words in each text.

    With `at_least_one`, a text shorter than `ngram_size` gets a single hash of all its words.
    """
    counts = np.maximum(words.sizes - ngram_size + 1, int(at_least_one))
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.minimum(starts + ngram_size, np.repeat(words.bounds[1:], counts))
    return Ragged(span_hashes(words.values, starts, ends), sizes_to_offsets(counts))
