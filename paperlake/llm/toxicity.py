"""Per-category toxicity scoring with a chain of linear classifiers (Read et al., 2011).

Each link in the chain is a classifier whose features are the text's terms and the probabilities
predicted by the preceding links. Training uses out-of-fold probabilities, so later links learn how
reliable the earlier ones are on unseen text rather than how well they fit their training data.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paperlake.llm import lasso
from paperlake.llm.arrays import (
    Ragged,
    ragged_from_lists,
    splitmix64,
    concat_ranges,
    run_starts,
    span_hashes,
)
from paperlake.llm.documents import with_struct_fields
from paperlake.llm.samples import BoundedSample
from paperlake.llm.tasks import Columns, apply_arrow_udf
from paperlake.llm.words import (
    decode_code_points,
    lowercase_and_mask,
    is_alphanumeric,
    split_into_chunks,
    word_hashes,
    find_word_spans,
)

ClassifierChain = dict[str, lasso.LinearModel]

# English keywords that suggest the category of a text already known to be toxic.
CUE_WORDS = {
    "insult": "clown dumb fool idiot imbecile jerk loser moron stupid",
    "degradation": "disgusting filth garbage pathetic scum subhuman trash vermin worthless",
    "threat": "die hurt kill murder shoot stab strangle",
}

# Word prefixes of these lengths are also terms, so a stem is learned from all its inflections.
_STEM_LENGTHS = (4, 5, 7)
# Each occurrence of a term up to this limit has its own weight, as a single one may be benign.
_MAX_TERM_OCCURRENCES = 3


def train_classifier_chain(
    documents: DataFrame,
    labels: DataFrame,
    cue_words: Mapping[str, str] | None = None,
    sample: BoundedSample = BoundedSample(),
    folds: int = 5,
) -> ClassifierChain:
    """Fit one classifier per column of `labels` except `doc_id`, in order, on a bounded sample.

    `cue_words` prepends weakly supervised classifiers for unlabelled categories. A text is a
    positive example of such a category if it has any true label and contains one of the category's
    words. See `BoundedSample.encode` for how nulls and duplicate rows are handled.
    """
    label_names = [name for name in labels.columns if name != "doc_id"]
    examples = sample.encode(
        documents, labels, apply_arrow_udf("array<int>", _term_lists, ["text"])
    )
    terms, label_lists = (
        ragged_from_lists(examples[name].combine_chunks())
        for name in ("features", "labels")
    )
    label_matrix = label_lists.values.reshape(-1, len(label_names))
    weak_labels = {
        n: label_matrix.any(axis=1) & _contains_any_word(terms, cues)
        for n, cues in (cue_words or {}).items()
    }
    models = fit_chain_models(
        terms, np.column_stack([*weak_labels.values(), label_matrix]), folds
    )
    return dict(zip([*weak_labels, *label_names], models))


def score_toxicity(documents: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a `p_<category>` probability per classifier in the chain, computed from the full text.

    Null or empty text scores the same as text with no predictive terms. A chain trained on no
    examples predicts 0.5. Scores depend only on the text, so ids may be null and duplicate rows
    score the same. Other columns are preserved unless they share a name with an output column.
    Empty input produces empty output.
    """
    models = {f"p_{category}": model for category, model in chain.items()}
    result_schema = ", ".join(f"`{name}` double" for name in models)
    return with_struct_fields(
        documents, apply_arrow_udf(result_schema, _score, ["text"], models), *models
    )


def fit_chain_models(
    terms: Ragged, labels: np.ndarray, folds: int
) -> list[lasso.LinearModel]:
    """Fit the chain on each row's terms, with one model per boolean column of `labels`."""
    postings = lasso.Postings.of(terms, labels.any(axis=1))
    fold_ids = _assign_folds(terms, folds)
    models = []
    previous_probs = np.empty((len(labels), 0))
    for target in labels.T:
        models.append(
            lasso.fit(postings, previous_probs, target, np.ones(len(labels), bool))
        )
        if len(models) < labels.shape[1]:
            out_of_fold_probs = np.empty(len(labels))
            for held_out in (fold_ids == fold_id for fold_id in range(folds)):
                fold_model = lasso.fit(postings, previous_probs, target, ~held_out)
                out_of_fold_probs[held_out] = fold_model.probabilities(
                    terms, previous_probs
                )[held_out]
            previous_probs = np.column_stack([previous_probs, out_of_fold_probs])
    return models


def _assign_folds(terms: Ragged, num_folds: int) -> np.ndarray:
    """Assign each row to a fold by hashing its terms, so duplicates can't leak across folds."""
    has_terms = terms.sizes > 0
    content_hashes = np.zeros(terms.row_count, np.int32)
    content_hashes[has_terms] = np.bitwise_xor.reduceat(
        terms.values, terms.bounds[:-1][has_terms]
    )
    return splitmix64(content_hashes) % num_folds


def _score(texts: pa.Array, links: ClassifierChain) -> Columns:
    terms = _extract_terms(texts)
    probs = np.empty((len(texts), 0))
    for model in links.values():
        probs = np.column_stack([probs, model.probabilities(terms, probs)])
    return dict(zip(links, probs.T))


def _contains_any_word(terms: Ragged, words: str) -> np.ndarray:
    target_hashes = (word_hashes(pa.array([words])).values >> 32).astype(np.int32)
    matching_rows = terms.row_of(np.flatnonzero(np.isin(terms.values, target_hashes)))
    return np.bincount(matching_rows, minlength=terms.row_count) > 0


def _term_lists(texts: pa.Array) -> pa.Array:
    return _extract_terms(texts).to_arrow()


def _extract_terms(texts: pa.Array) -> Ragged:
    """Encode the first few occurrences of each word and stem per text as distinct 32-bit hashes."""
    keys = np.sort(
        np.concatenate(
            [
                _term_keys(chunk)
                for chunk in split_into_chunks(decode_code_points(texts))
            ]
        )
    )
    first_indices = run_starts(keys)
    counts = np.minimum(np.diff(first_indices, append=len(keys)), _MAX_TERM_OCCURRENCES)
    keys = keys[first_indices].repeat(counts) ^ concat_ranges(0, counts)
    return Ragged(
        keys.astype(np.int32), (keys >> 32).searchsorted(np.arange(len(texts) + 1))
    )


def _term_keys(code_points: Ragged) -> np.ndarray:
    """Return a key per word or stem occurrence: row index in the high 32 bits, hash in the low."""
    masked_chars = lowercase_and_mask(code_points, is_alphanumeric)
    starts, ends = find_word_spans(masked_chars)
    stem_indices = [np.flatnonzero(ends - starts > length) for length in _STEM_LENGTHS]
    word_indices = np.concatenate([np.arange(len(starts)), *stem_indices])
    term_ends = np.concatenate(
        [ends, *(starts[idx] + n for idx, n in zip(stem_indices, _STEM_LENGTHS))]
    )
    hashes = splitmix64(
        span_hashes(masked_chars.values, starts[word_indices], term_ends)
    )
    return masked_chars.row_of(starts)[word_indices] << 32 | (hashes >> 32).astype(
        np.int64
    )
