"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its queue's cumulative word count, including the document, divided by the source's target. Sorting
by finish time interleaves the queues, so every prefix of the mix has the target proportions. The
mix ends when the budget is exhausted.

Only ids and sizes are sorted. Texts are joined back at the end, and only if the caller needs them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from paperlake.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    original_id,
    unnest_document,
    text_or_empty,
    nest_document,
)
from paperlake.llm.totals import with_prefix_sums
from paperlake.operators.skew import lookup
from paperlake.workspace import Staged, stage_and_clean_up

# A word is a run of any characters other than ASCII whitespace.
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mix:
    """A planned mix. `plan` has one row per document, with the `positions` of its copies."""

    documents: DataFrame
    plan: DataFrame

    def account(self) -> DataFrame:
        """Return each document's `size` and `taken`, and its source's `source_size` and `target`.

        All four are word counts. The document is included in full, `copies` times.
        """
        copies = size("positions")
        return self.plan.select(
            original_id().alias("doc_id"),
            "size",
            "source_size",
            "target",
            (col("size") * copies).alias("taken"),
            copies.alias("copies"),
        )

    def stream(self) -> DataFrame:
        """Return one row per selected copy, with its 0-based `epoch` and starting word `position`.

        All other document columns are preserved.
        """
        keys = key_columns() | {"queue": _source_key()}
        copies = self.plan.select(
            *keys, posexplode("positions").alias("epoch", "position")
        )
        joined = (
            nest_document(self.documents, keys)
            .dropDuplicates(list(keys))
            .join(copies, list(keys))
        )
        return unnest_document(joined, epoch=col("epoch"), position=col("position"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> Mix:
    """Allocate `budget_share` of all words across sources by `weights` (`source`, `weight`).

    Each target is capped at `max_epochs` times the source's size, and the excess is redistributed
    to the other sources. The mix is within half a document of the budget, and each source falls
    short of its target by less than one document.

    A null source is treated as its own source. Sources without a positive weight are excluded, and
    a source with several weights uses the largest. Null and blank texts have size 0 and are never
    selected. Long texts are never truncated. Ids may be null, and duplicate rows count as separate
    documents. Ties in finish time are broken by source, so the mix is deterministic for the same
    rows and seed. Extra columns are ignored, and empty input produces an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("budget_share must not be negative, and max_epochs at least 1")

    def build_plan() -> DataFrame:
        word_count = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint")
        columns = key_columns() | {"queue": _source_key(), "size": word_count}
        projected = nest_document(documents, columns).drop("document")
        doc_sizes = Staged(
            projected.withColumn("row", monotonically_increasing_id()),
            all=F.sum("size"),
        )
        budget = budget_share * (doc_sizes.metrics["all"] or 0)
        targets = Staged(
            _compute_source_targets(doc_sizes.rows, weights, budget, max_epochs)
        )
        doc_targets = lookup(
            doc_sizes.rows,
            targets.rows,
            ["queue"],
            ["row"],
            table_rows=targets.row_count,
        )
        schedule = _schedule_epochs(doc_targets, max_epochs, seed)
        selected = schedule.filter(col("position") + col("size") / 2 <= budget)
        positions = selected.groupBy("row").agg(
            collect_list("position").alias("positions")
        )
        sorted_positions = sort_array(coalesce("positions", array()))
        return doc_targets.join(positions, "row", "left").withColumn(
            "positions", sorted_positions
        )

    return Mix(documents, stage_and_clean_up(documents.sparkSession, build_plan).rows)


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to the sources in code point order, with nulls last."""
    sources = documents.select("source", _source_key().alias("queue")).distinct()
    ranked = with_prefix_sums(sources, ["queue"], rank=lit(1))
    weight = lit([float(value) for value in weight_cycle])[
        (col("rank") % len(weight_cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _source_key() -> Column:
    """Encode the source as a non-null key that sorts a null source last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each `queue`'s `source_size`, `target` and the total size of earlier active queues.

    Uses water-filling: sources reach their caps in order of cap / weight. For each source, assume
    that all earlier sources are capped and the rest share the remaining budget. The actual number
    of words per unit of weight is the maximum over these cases.
    """
    positive_weights = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
        _source_key().alias("queue")
    )
    sources = Staged(
        doc_sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(
            positive_weights.agg(F.max("weight").cast("double").alias("weight")),
            "queue",
            "left",
        )
        .withColumn("cap", col("source_size") * max_epochs),
        weight=F.sum("weight"),
    )
    weighted = sources.rows.dropna().withColumn("fills_at", col("cap") / col("weight"))
    cumulative = with_prefix_sums(
        weighted, ["fills_at", "queue"], full=col("cap"), gone=col("weight")
    )
    remaining_weight = greatest(lit(sources.metrics["weight"]) - col("gone"), "weight")
    words_per_weight = (
        cumulative.agg(F.max((budget - col("full")) / remaining_weight)).first()[0]
        or 0.0
    )
    target = least(coalesce("weight", lit(0.0)) * words_per_weight, "cap")
    targets = sources.rows.select("queue", "source_size", target.alias("target"))
    active_size = when(col("target") > 0, col("source_size"))
    return with_prefix_sums(targets, ["queue"], earlier_queues=active_size)


def _schedule_epochs(doc_targets: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Compute the `position` of each `row` in each epoch, assuming an unlimited budget."""
    queued = (
        doc_targets.filter((col("size") > 0) & (col("target") > 0))
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("lot", xxhash64(lit(seed), "epoch", *DOCUMENT_KEY))
    )
    sort_keys = ["queue", "epoch", "lot", "id", "row"]
    with_offsets = with_prefix_sums(queued, sort_keys, ahead=col("size"))
    cumulative_words = col("ahead") + col("size") - col("earlier_queues") * max_epochs
    finish_times = with_offsets.select(
        "row", "size", "ahead", (cumulative_words / col("target")).alias("finish")
    )
    return with_prefix_sums(finish_times, ["finish", "ahead"], position=col("size"))
