"""Compression-based language identification.

Each language has a raw-content zstandard dictionary built from excerpts of its texts. A text is
compressed with every dictionary and assigned the language that gives the smallest output. Texts are
compressed in blocks, since back-references within a long text would otherwise outweigh the
dictionary.
"""

import json
from collections.abc import Mapping
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit, xxhash64

from paperlake.llm.arrays import Ragged, split_spans
from paperlake.llm.documents import with_struct_fields
from paperlake.llm.samples import lot
from paperlake.llm.tasks import Columns, apply_arrow_udf, map_pieces
from paperlake.llm.words import lowercase_and_mask, apply_in_chunks
from paperlake.workspace import Staged

UNDETERMINED = "und"

_EXCERPT_LETTERS = 256
_BLOCK_LETTERS = 2_048
# Scores measure bytes saved relative to noise, modeled as this factor times sqrt(compressed size).
_SCATTER = 0.25
# zstd stores barely compressible blocks raw. Padding ensures that even a few words get compressed.
_PADDING = bytes(64)
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "window_log": 20,
    "hash_log": 17,
    "search_log": 3,
    "min_match": 4,
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": False,
}


def train_dictionaries(
    documents: DataFrame,
    documents_per_language: int = 1_000,
    excerpts_per_language: int = 256,
    max_languages: int = 1_000,
) -> dict[str, bytes]:
    """Build a dictionary per `lang` from random excerpts taken anywhere in its sampled documents.

    About `documents_per_language` documents are sampled. Rows with a null `lang` or no letters are
    ignored, and duplicates count once. Raises `ValueError` if there are more than `max_languages`
    languages, because all dictionaries are sent to every task.
    """
    examples = documents.filter(col("lang").isNotNull()).select(
        "lang", lot().alias("lot"), "text"
    )
    sample = _downsample_by_language(examples, documents_per_language, max_languages)
    excerpts = map_pieces(
        sample, "lang string, excerpt binary", _list_excerpts
    ).distinct()
    with Staged(
        excerpts.select("lang", xxhash64("excerpt").alias("lot"), "excerpt")
    ) as staged:
        sampled_excerpts = sorted(
            _downsample_by_language(
                staged.rows, 2 * excerpts_per_language, max_languages
            ).collect()
        )
    return {
        language: b"".join(row.excerpt for row in islice(rows, excerpts_per_language))
        for language, rows in groupby(sampled_excerpts, key=lambda row: row.lang)
    }


def identify_language(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add the predicted language `lang_pred`, its `score` from 0 to 1, `margin` and `rejected`.

    The margin is the fraction of bytes that the best dictionary saves over the runner-up, or over
    no dictionary if that is closer. A margin below `min_margin` is rejected: the text is in an
    unknown language, multilingual, or too short to classify. `lang_pred` still holds the best guess,
    with ties going to the first language in sort order. Texts that are null or have no letters, and
    all texts if there are no dictionaries, are `und` and rejected, with score and margin 0.

    The result depends only on the full text, so ids may be null and duplicate rows get the same
    result. Other columns are preserved unless they share a name with an output column. Empty input
    yields empty output.
    """
    schema = "lang_pred string, score double, margin double, rejected boolean"
    prediction = apply_arrow_udf(
        schema, _identify, ["text"], _Compressors(dictionaries), min_margin
    )
    return with_struct_fields(
        documents, prediction, "lang_pred", "score", "margin", "rejected"
    )


def _downsample_by_language(
    df: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample about `sample_size` rows per `lang` (at least one) by `lot`, without shuffling rows."""
    language_stats = (
        df.groupBy("lang").agg(count("*"), F.min("lot")).take(max_languages + 1)
    )
    if len(language_stats) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    cutoffs = [
        (lang, min(min_hash + 2**64 * sample_size // n, 2**63 - 1))
        for lang, n, min_hash in language_stats
    ]
    cutoff_by_lang = from_json(lit(json.dumps(dict(cutoffs))), "map<string, bigint>")
    return df.filter(col("lot") <= cutoff_by_lang[col("lang")])


class _Compressors:
    """One compressor per language plus a final no-dictionary baseline, built once per task."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.languages = sorted(dictionaries)
        self._contents = [dictionaries[language] for language in self.languages]
        self._built: list[zstandard.ZstdCompressor] = []

    def sizes(self, blocks: list[bytes]) -> np.ndarray:
        """Return the compressed sizes, with one row per compressor and one column per block."""
        self._built = self._built or [
            *map(_build_compressor, self._contents),
            _build_compressor(None),
        ]
        padded = [b" " + block + _PADDING for block in blocks]
        return np.array(
            [[len(c.compress(block)) for block in padded] for c in self._built]
        )


def _build_compressor(content: bytes | None) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    if content is None:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _identify(texts: pa.Array, compressors: _Compressors, min_margin: float) -> Columns:
    rows, blocks = _split_letter_blocks(texts, _BLOCK_LETTERS)
    sizes = np.array(
        [
            np.bincount(rows, block_sizes, len(texts))
            for block_sizes in compressors.sizes(blocks)
        ]
    )
    is_scorable = (sizes[0] > 0) & bool(compressors.languages)
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores, margins = np.zeros((2, len(texts)))
    if is_scorable.any():
        sizes = sizes[:, is_scorable]
        best = sizes[:-1].min(axis=0)
        runner_up = np.sort(sizes, axis=0)[1]
        predictions[is_scorable] = np.array(compressors.languages, object)[
            sizes[:-1].argmin(axis=0)
        ]
        margins[is_scorable] = np.maximum(1 - best / runner_up, 0)
        likelihoods = np.exp((sizes.min(axis=0) - sizes) / (_SCATTER * np.sqrt(best)))
        scores[is_scorable] = likelihoods[:-1].max(axis=0) / likelihoods.sum(axis=0)
    rejected = ~is_scorable | (margins < min_margin)
    return {
        "lang_pred": predictions,
        "score": scores,
        "margin": margins,
        "rejected": rejected,
    }


def _list_excerpts(examples: pa.RecordBatch) -> Columns:
    rows, excerpts = _split_letter_blocks(examples["text"], _EXCERPT_LETTERS)
    return {"lang": examples["lang"].take(rows), "excerpt": excerpts}


def _split_letter_blocks(
    texts: pa.Array, block_size: int
) -> tuple[np.ndarray, list[bytes]]:
    """Split texts into blocks of lowercase, space-terminated words. Return (row indices, blocks)."""
    words = apply_in_chunks(texts, _normalize_words)
    starts, ends = split_spans(words.bounds[:-1], words.bounds[1:], block_size)
    joined = str(words.values, "utf-32-le")
    blocks = [
        joined[start:end].encode() for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return words.row_of(starts), blocks


def _normalize_words(characters: Ragged) -> Ragged:
    letters = lowercase_and_mask(characters, str.isalpha)
    is_letter = letters.values != 0
    keep_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    return Ragged(
        np.maximum(letters.values[keep_indices], ord(" ")),
        keep_indices.searchsorted(letters.bounds),
    )
