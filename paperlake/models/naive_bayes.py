"""Multinomial naive Bayes on DataFrames, with no limit on vocabulary size or category count.

A paper's score for a category is the log prior, plus the smoothed log-likelihood of an unseen word
for each in-vocabulary token, plus a weight (`bonus`) for each token seen in that category during
training. Only these sparse weights are stored, and scoring is a join on the word. The most frequent
words account for most occurrences and have the longest weight lists, so they are broadcast. Only
the remaining words are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    explode,
    explode_outer,
    inline,
    isnull,
    lit,
    log,
    log1p,
    size,
    struct,
    when,
    xxhash64,
)

from paperlake.operators.sizing import repartition_for_row_count
from paperlake.operators.skew import lookup
from paperlake.settings import BROADCAST_ROWS
from paperlake.workspace import Staged, materialize

_SMOOTHING = 0.1
# Sentinel added once per paper. Its counts give the priors, and it joins to every category.
_PRIOR_TOKEN = ""
# Number of `bonuses` entries that take about as much memory as one row of a broadcast table.
_BONUSES_PER_ROW = 2


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted multinomial naive Bayes model.

    `words` holds each `word` with its frequency (`uses`) and per-label weights (`bonuses`).
    `labels` holds each `label` with its log prior and unseen-word log-likelihood.
    """

    words: Staged
    labels: Staged

    @classmethod
    def fit(cls, train_df: DataFrame) -> "NaiveBayes":
        """Fit a model that predicts `category` from `tokens`, in one pass over the input."""
        frequency = col("count")
        with Staged(
            _explode_tokens(train_df, "category").groupBy("word", "category").count()
        ) as counts:
            is_word = col("word") != _PRIOR_TOKEN
            label = xxhash64("category").alias("label")
            weight = (
                when(is_word, log1p(frequency / _SMOOTHING))
                .otherwise(0.0)
                .alias("bonus")
            )
            weights = collect_list(struct(label, weight)).alias("bonuses")
            vocabulary = Staged(
                counts.rows.groupBy("word").agg(
                    weights, F.sum(frequency).alias("uses")
                ),
                entries=coalesce(F.sum(size("bonuses")), lit(0)),
            )
            smoothed_total = (
                F.sum(when(is_word, frequency).otherwise(0))
                + _SMOOTHING * vocabulary.row_count
            )
            labels_df = counts.rows.groupBy(label, "category").agg(
                log(F.sum(when(~is_word, frequency))).alias("prior"),
                log(_SMOOTHING / smoothed_total).alias("unseen"),
            )
            return cls(vocabulary, Staged(labels_df))

    def chances(self, papers: DataFrame) -> DataFrame:
        """Return the probability (`chance`) and log `score` of each `category` per `paper_id`."""
        weights_df = self._bonuses_of(papers)
        # An extra entry with a null label counts the in-vocabulary tokens in the same aggregation.
        counter_entry = struct(
            lit(None).cast("bigint").alias("label"), lit(1.0).alias("bonus")
        )
        paper_window = Window.partitionBy("paper_id")
        word_count = F.max(when(isnull("label"), col("bonus") - 1)).over(paper_window)
        weight_sums_df = (
            weights_df.select(
                "paper_id", inline(array_append("bonuses", counter_entry))
            )
            .groupBy("paper_id", "label")
            .agg(F.sum("bonus").alias("bonus"))
        )
        return (
            lookup(
                weight_sums_df,
                self.labels.rows,
                ["label"],
                ["paper_id"],
                "left",
                self.labels.row_count,
            )
            .withColumn(
                "score", col("prior") + word_count * col("unseen") + col("bonus")
            )
            .filter("label IS NOT NULL")
            .withColumn("odds", exp(col("score") - F.max("score").over(paper_window)))
            .withColumn("chance", col("odds") / F.sum("odds").over(paper_window))
            .select("paper_id", "category", "score", "chance")
        )

    def _bonuses_of(self, papers: DataFrame) -> DataFrame:
        """Look up `bonuses` for each in-vocabulary token occurrence, partitioned by `paper_id`."""
        frequent_words_df = self.words.rows
        tokens = array_append("tokens", _PRIOR_TOKEN).alias("tokens")
        null_weights = lit(None).cast(frequent_words_df.schema["bonuses"].dataType)
        inputs_df = papers.select("paper_id", tokens, null_weights.alias("rare"))
        max_broadcast_entries = _BONUSES_PER_ROW * BROADCAST_ROWS.of(
            papers.sparkSession
        )
        if self.words.metrics["entries"] > max_broadcast_entries:
            sorted_words_df = frequent_words_df.orderBy(desc("uses"), "word")
            frequent_words_df = materialize(
                sorted_words_df.limit(max_broadcast_entries // self.labels.row_count)
            )
            tokens_df = _explode_tokens(papers, "paper_id")
            rare_tokens_df = tokens_df.join(
                broadcast(frequent_words_df.select("word")), "word", "left_anti"
            )
            rare_weights_df = lookup(
                rare_tokens_df, self.words.rows, ["word"], ["paper_id"]
            )
            inputs_df = inputs_df.union(
                rare_weights_df.select("paper_id", lit(None), "bonuses")
            )
        return (
            repartition_for_row_count(
                inputs_df, papers.count() * self.labels.row_count, "paper_id"
            )
            .select("paper_id", "rare", explode_outer("tokens").alias("word"))
            .join(broadcast(frequent_words_df), "word", "left")
            .select("paper_id", coalesce("bonuses", "rare").alias("bonuses"))
        )


def _explode_tokens(papers: DataFrame, key_column: str) -> DataFrame:
    return papers.select(
        key_column, explode(array_append("tokens", _PRIOR_TOKEN)).alias("word")
    )
