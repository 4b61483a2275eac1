"""L1-regularized logistic regression over a large vocabulary with few informative terms."""

from typing import NamedTuple

import numpy as np

from paperlake.llm.arrays import Ragged, sizes_to_offsets, sigmoid

_L1_PENALTY = 0.5
_NUM_SWEEPS = 25

# A term is a candidate if its positive count is this many standard deviations above expectation.
_MIN_Z_SCORE = 4.5
_MIN_POSITIVES = 3


class LinearModel(NamedTuple):
    """Weights for the presence of each of the sorted `terms`, and for additional numeric inputs."""

    terms: np.ndarray
    term_weights: np.ndarray
    input_weights: np.ndarray
    bias: float

    def probabilities(self, rows: Ragged, inputs: np.ndarray) -> np.ndarray:
        """Predict a probability for each row of distinct terms and its matching row of `inputs`."""
        indices = np.flatnonzero(_fast_isin(rows.values, self.terms))
        weights = self.term_weights[self.terms.searchsorted(rows.values[indices])]
        term_logits = np.bincount(rows.row_of(indices), weights, rows.row_count)
        return sigmoid(self.bias + term_logits + inputs @ self.input_weights)


class Postings(NamedTuple):
    """An inverted index from each of the sorted `terms` to the `rows` that contain it."""

    terms: np.ndarray
    rows: Ragged

    @classmethod
    def of(cls, rows: Ragged, is_positive: np.ndarray) -> "Postings":
        """Index the 32-bit terms that occur in enough positive rows to be candidates in any fit."""
        positive_terms = rows.values[np.repeat(is_positive, rows.sizes)]
        terms, counts = np.unique(positive_terms, return_counts=True)
        terms = terms[counts >= _MIN_POSITIVES]
        # View each (row, term) pair as one 64-bit integer so the pairs can be sorted in place.
        row_numbers = np.repeat(np.arange(rows.row_count, dtype=np.int32), rows.sizes)
        pairs = np.column_stack([row_numbers, rows.values])
        pairs.view("<i8").sort(axis=0)
        starts, ends = (
            pairs[:, 1].searchsorted(terms, side) for side in ("left", "right")
        )
        posting_lists = [
            row_numbers[:0],
            *(pairs[start:end, 0] for start, end in zip(starts, ends)),
        ]
        return cls(
            terms,
            Ragged(np.concatenate(posting_lists), sizes_to_offsets(ends - starts)),
        )

    def counts(self, row_mask: np.ndarray) -> np.ndarray:
        """Count the rows selected by `row_mask` that contain each term."""
        return np.add.reduceat(
            row_mask[self.rows.values], self.rows.bounds[:-1], dtype=np.int32
        )


def fit(
    postings: Postings, inputs: np.ndarray, labels: np.ndarray, train_mask: np.ndarray
) -> LinearModel:
    """Fit by coordinate descent on the rows in `train_mask`. Labels of other rows are ignored."""
    positives = labels & train_mask
    prior = (positives.sum() + 0.5) / (train_mask.sum() + 1)
    candidates = _select_candidate_terms(postings, positives, train_mask, prior)
    bounds = postings.rows.bounds
    train_rows = np.flatnonzero(train_mask)
    term_rows = (
        postings.rows.values[bounds[term] : bounds[term + 1]] for term in candidates
    )
    features = [
        *((rows[train_mask[rows]], 1.0, _L1_PENALTY) for rows in term_rows),
        *((train_rows, values[train_rows], _L1_PENALTY) for values in inputs.T),
        (train_rows, 1.0, 0.0),
    ]
    weights = np.append(np.zeros(len(features) - 1), np.log(prior / (1 - prior)))
    logits = np.full(len(labels), weights[-1])
    for sweep in range(_NUM_SWEEPS if len(candidates) or inputs.size else 0):
        # Most weights stay 0, so update only the active set between periodic full sweeps.
        for index in np.flatnonzero(weights) if sweep % 8 else range(len(features)):
            rows, values, penalty = features[index]
            step = _newton_step(
                weights[index], values, logits[rows], positives[rows], penalty
            )
            weights[index] += step
            logits[rows] += step * values

    term_weights = weights[: len(candidates)]
    input_weights = weights[len(candidates) : -1]
    nonzero = [index for index in np.argsort(candidates) if term_weights[index]]
    return LinearModel(
        postings.terms[candidates[nonzero]],
        term_weights[nonzero],
        input_weights,
        weights[-1],
    )


def _select_candidate_terms(
    postings: Postings, positives: np.ndarray, train_mask: np.ndarray, prior: float
) -> np.ndarray:
    """Return the indices of terms associated with positive rows, by descending z-score."""
    positive_counts = postings.counts(positives)
    totals = postings.counts(train_mask)
    z_scores = (positive_counts - totals * prior) / np.sqrt(
        np.maximum(totals, 1) * prior * (1 - prior)
    )
    selected = np.flatnonzero(
        (positive_counts >= _MIN_POSITIVES) & (z_scores >= _MIN_Z_SCORE)
    )
    return selected[np.argsort(-z_scores[selected], kind="stable")]


def _newton_step(
    weight: float,
    values: np.ndarray | float,
    logits: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> float:
    """Return the soft-thresholded step for one weight, clipped in case the loss is nearly flat."""
    predicted = sigmoid(logits)
    curvature = (predicted * (1 - predicted) * values**2).sum() + 1e-9
    numerator = weight * curvature + ((labels - predicted) * values).sum()
    new_weight = np.sign(numerator) * max(abs(numerator) - penalty, 0) / curvature
    return min(max(new_weight - weight, -1.5), 1.5)


def _fast_isin(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    """Like `np.isin`, but first rule out most values with a lookup table on the low 16 bits."""
    table = np.zeros(2**16, bool)
    table[test_values & 0xFFFF] = True
    mask = table[values & 0xFFFF]
    mask[mask] = np.isin(values[mask], test_values)
    return mask
