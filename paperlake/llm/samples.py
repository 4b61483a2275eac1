"""Bounded samples of labelled documents for training small models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, octet_length, xxhash64

from paperlake.llm.documents import non_null_id, text_or_empty
from paperlake.workspace import Staged


def lot() -> Column:
    """Return a deterministic pseudo-random sampling key, hashed from the document id."""
    return xxhash64(non_null_id())


@dataclass(frozen=True)
class BoundedSample:
    """A sample of at most `max_documents` untruncated texts, totalling at most `max_bytes`.

    The documents with the smallest sampling keys (see `lot`) are selected.
    """

    max_documents: int = 10_000
    max_bytes: int = 2**25

    def encode(
        self, documents: DataFrame, labels: DataFrame, features: Column
    ) -> pa.Table:
        """Collect the `features` and labels of each sampled `text`, ordered by sampling key.

        Every column of `labels` except `doc_id` is a label, which is true if positive. Label rows
        with a null in any column are dropped. For duplicate ids, a label is true if it is true in
        any row, and the lexicographically smallest text is used.
        """
        label_columns = [name for name in labels.columns if name != "doc_id"]
        sampled_labels = (
            labels.dropna()
            .join(documents.select("doc_id"), "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(
                array(
                    *(F.max(labels[name].cast("double")) > 0 for name in label_columns)
                ).alias("labels")
            )
            .orderBy(lot(), "doc_id")
            .limit(self.max_documents)
        )
        examples = (
            documents.select("doc_id", text_or_empty().alias("text"))
            .join(broadcast(sampled_labels), "doc_id")
            .filter(octet_length("text") <= self.max_bytes)
            .groupBy(lot().alias("lot"), "labels")
            .agg(F.min("text").alias("text"))
        )
        with Staged(examples) as staged:
            within_budget = staged.rows.filter(
                col("lot") <= self._last_lot(staged.rows)
            )
            encoded = within_budget.select("lot", "labels", features.alias("features"))
            return encoded.toArrow().sort_by("lot")

    def _last_lot(self, examples: DataFrame) -> int:
        sampling_keys, sizes = (
            examples.select("lot", octet_length("text")).toArrow().sort_by("lot")
        )
        within_budget = np.cumsum(sizes.to_numpy(), dtype=np.int64) <= self.max_bytes
        return int(max(sampling_keys.to_numpy()[within_budget], default=0))
