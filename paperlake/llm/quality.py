"""Quality scoring with attention-based multiple-instance learning.

Labels apply to whole documents, but a defect may be confined to one passage, so each document is
modelled as a bag of passages. Each passage has character-class, word and repetition features, and
a network (see `attention`) learns which passages to attend to.
"""

import string
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paperlake.llm import attention
from paperlake.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    concat_columns,
    row_histograms,
    ragged_from_lists,
    splitmix64,
    repeat_indices,
    concat_ranges,
    span_hashes,
    count_at_first_occurrence,
)
from paperlake.llm.documents import with_struct_fields
from paperlake.llm.samples import BoundedSample
from paperlake.llm.tasks import Columns, apply_arrow_udf
from paperlake.llm.words import (
    decode_code_points,
    lowercase_and_mask,
    is_alphanumeric,
    hash_ngrams,
    split_into_chunks,
    map_characters,
    find_word_spans,
)

PASSAGE_CHARACTERS = 512

# A character's class is the first match among itself, its Unicode category and its major category.
_CHAR_CLASSES = (
    *string.punctuation,
    "\n",
    "Ll",
    "Lu",
    "L*",
    "M*",
    "N*",
    "P*",
    "S*",
    "Z*",
    "C*",
)
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 32
_REPEAT_NGRAM_SIZES = (1, 2, 5)
FEATURE_COUNT = (
    len(_CHAR_CLASSES)
    + _WORD_LENGTH_BINS
    + _WORD_BUCKETS
    + 2 * len(_REPEAT_NGRAM_SIZES)
    + 1
)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample: BoundedSample = BoundedSample(),
    seed: int = 0,
) -> attention.Network:
    """Fit the network to `labels.quality` on a bounded sample (see `BoundedSample.encode`)."""
    features = apply_arrow_udf("array<float>", _flat_features, ["text"])
    examples = sample.encode(documents, labels.select("doc_id", "quality"), features)
    flattened, targets = (
        ragged_from_lists(examples[name].combine_chunks())
        for name in ("features", "labels")
    )
    bags = Ragged(
        flattened.values.reshape(-1, FEATURE_COUNT), flattened.bounds // FEATURE_COUNT
    )
    return attention.fit(bags, targets.values, seed)


def score_quality(documents: DataFrame, network: attention.Network) -> DataFrame:
    """Add a `score` in [0, 1] and the per-passage `attention` weights, which sum to 1.

    The full text is split into equal passages of at most `PASSAGE_CHARACTERS`. A null or empty text
    is scored as one empty passage. A network trained on no examples scores 0.5. The score depends
    only on the text, so ids may be null and duplicate rows get the same score. Extra columns are
    preserved unless their names collide with an output column. Empty input produces empty output.
    """
    prediction = apply_arrow_udf(
        "score double, attention array<double>", _score, ["text"], network
    )
    return with_struct_fields(documents, prediction, "score", "attention")


def _score(texts: pa.Array, network: attention.Network) -> Columns:
    bags = _passage_features(texts)
    output = attention.forward(network, bags)
    weights = Ragged(output.attention, bags.bounds)
    return {"score": output.probabilities, "attention": weights.to_arrow()}


def _flat_features(texts: pa.Array) -> pa.Array:
    bags = _passage_features(texts)
    return Ragged(bags.values.ravel(), bags.bounds * FEATURE_COUNT).to_arrow()


def _passage_features(texts: pa.Array) -> Ragged:
    """Compute one feature vector per passage, with values in [0, 1], grouped by text."""
    passages, text_offsets = _split_passages(decode_code_points(texts))
    char_class_counts = sum(map(_count_char_classes, split_into_chunks(passages)))
    hashes, lengths, word_passages = concat_columns(
        map(_list_words, split_into_chunks(passages))
    )
    words = Ragged(hashes, word_passages.searchsorted(text_offsets))

    def normalized_histograms(
        rows: np.ndarray, bins: np.ndarray, bin_count: int
    ) -> np.ndarray:
        counts = row_histograms(
            rows, bins.astype(np.int64), passages.row_count, bin_count
        )
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    features = [
        np.sqrt(char_class_counts / passages.sizes[:, None]),
        normalized_histograms(
            word_passages, np.minimum(lengths, _WORD_LENGTH_BINS) - 1, _WORD_LENGTH_BINS
        ),
        normalized_histograms(word_passages, hashes % _WORD_BUCKETS, _WORD_BUCKETS),
        np.log(passages.sizes) / np.log(PASSAGE_CHARACTERS),
    ]
    for ngram_size in _REPEAT_NGRAM_SIZES:
        ngrams = hash_ngrams(words, ngram_size)
        rows = word_passages[concat_ranges(words.bounds[:-1], ngrams.sizes)]
        for scope in (rows, ngrams.rows()):
            features.append(
                normalized_histograms(
                    rows, count_at_first_occurrence(ngrams.values, scope) == 0, 2
                )[:, 1]
            )
    return Ragged(np.column_stack(features).astype(np.float32), text_offsets)


def _split_passages(characters: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the characters with one row per passage, and the offsets of each text's passages."""
    counts = -(-characters.sizes // PASSAGE_CHARACTERS)
    text_idx = repeat_indices(counts)
    starts = (
        characters.bounds[text_idx]
        + concat_ranges(0, counts) * characters.sizes[text_idx] // counts[text_idx]
    )
    return Ragged(
        characters.values, np.append(starts, characters.bounds[-1])
    ), sizes_to_offsets(counts)


def _count_char_classes(passages: Ragged) -> np.ndarray:
    classes = map_characters(passages, _char_class_index)
    return row_histograms(
        classes.rows(), classes.values, classes.row_count, len(_CHAR_CLASSES)
    )


def _list_words(passages: Ragged) -> tuple[np.ndarray, ...]:
    """Return each word's hash, its length and the index of the passage it starts in."""
    normalized = lowercase_and_mask(passages, is_alphanumeric)
    starts, ends = find_word_spans(normalized)
    return (
        splitmix64(span_hashes(normalized.values, starts, ends)),
        ends - starts,
        normalized.row_of(starts),
    )


def _char_class_index(character: str) -> int:
    category = unicodedata.category(character)
    return next(
        _CHAR_CLASSES.index(k)
        for k in (character, category, f"{category[0]}*")
        if k in _CHAR_CLASSES
    )
