"""Predict paper categories from titles and summaries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lit,
)

from paperlake.functions.records import (
    filter_dated_records,
    listed_categories,
    published_ts,
)
from paperlake.functions.text import has_text, words
from paperlake.functions.times import as_utc
from paperlake.models.naive_bayes import NaiveBayes
from paperlake.operators.ranking import top_n_per_group

# Papers published on or after this date are held out to evaluate predictions against true labels.
TRAINING_END = datetime(2023, 7, 1)

# The primary category is about as predictive of cross-lists as three words of the text.
_MAIN_CATEGORY_WEIGHT = 3


def predict_main_category(
    papers: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on labelled papers before `training_end` and predict the rest's primary category."""
    is_training = has_text("primary_category") & _is_published_before(training_end)
    tokenized_df = papers.withColumn("tokens", words("title", "summary"))
    train_df = tokenized_df.filter(is_training).withColumnRenamed(
        "primary_category", "category"
    )
    holdout_df = tokenized_df.filter(~is_training)
    return holdout_df.join(
        _top_categories(NaiveBayes.fit(train_df).chances(holdout_df), 1), "paper_id"
    ).select(
        "paper_id",
        col("primary_category").alias("actual_category"),
        col("category").alias("predicted_category"),
        col("chance").alias("confidence"),
    )


def suggest_cross_lists(
    papers: DataFrame, top_n: int = 3, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on papers before `training_end` and suggest `top_n` cross-lists for each later one."""
    primary_category = col("primary_category")
    # The space prevents these tokens from colliding with words from the text.
    category_tokens = array_repeat(
        concat(lit("in "), primary_category), _MAIN_CATEGORY_WEIGHT
    )
    tokenized_df = (
        filter_dated_records(papers)
        .filter(has_text(primary_category))
        .withColumn("tokens", concat(words("title", "summary"), category_tokens))
        .withColumn("cross_lists", array_remove(listed_categories(), primary_category))
    )
    is_training = _is_published_before(training_end)
    train_df = tokenized_df.filter(is_training).withColumn(
        "category", explode("cross_lists")
    )
    holdout_df = tokenized_df.filter(~is_training)
    # Take one extra candidate, since the primary category may be among them.
    candidates_df = _top_categories(
        NaiveBayes.fit(train_df).chances(holdout_df), top_n + 1
    ).drop("rank_no")
    cross_lists_df = holdout_df.join(candidates_df, "paper_id").filter(
        col("category") != primary_category
    )
    return _top_categories(cross_lists_df, top_n).select(
        "paper_id",
        "rank_no",
        col("category").alias("suggested_category"),
        array_contains("cross_lists", col("category")).alias("is_listed"),
    )


def _top_categories(scores_df: DataFrame, top_n: int) -> DataFrame:
    return top_n_per_group(scores_df, ["paper_id"], [desc("score"), "category"], top_n)


def _is_published_before(cutoff: datetime) -> Column:
    return coalesce(published_ts() < lit(as_utc(cutoff)), lit(False))
