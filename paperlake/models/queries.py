"""Queries that fit and apply the models to the stored papers of a capture."""

from pyspark.sql import DataFrame, SparkSession

from paperlake.models.categories import predict_main_category, suggest_cross_lists
from paperlake.models.forecast import forecast_volumes
from paperlake.models.related import find_related_papers
from paperlake.models.topics import assign_topics
from paperlake.sources.capture import stored_papers


def primary_category_prediction(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Predict the primary category from title and summary, mainly for papers that lack one.

    The model is trained on labelled papers published before July 2023. Returns one row per
    remaining paper, with its actual category, predicted category and the model's confidence.
    """
    return predict_main_category(stored_papers(spark, capture_dir, spread=True))


def cross_list_suggestion(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Suggest cross-list categories for moderators to review.

    The model is trained on the text and primary category of papers published before July 2023.
    Returns three ranked rows per later paper with a primary category, each flagging whether the
    paper is already listed in the suggested category.
    """
    return suggest_cross_lists(stored_papers(spark, capture_dir, spread=True))


def paper_topic_clusters(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Cluster papers into up to thirty topics, independently of their categories.

    Returns one row per paper, with its topic's id, size and top five keywords. Papers with no
    words are not assigned a topic.
    """
    return assign_topics(stored_papers(spark, capture_dir, spread=True))


def category_volume_forecast(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Backtest a three-month volume forecast for each primary category.

    The model is trained on January 2021 through September 2023. Returns one row per category and
    month of the following quarter, with the forecast and actual counts.
    """
    return forecast_volumes(stored_papers(spark, capture_dir))


def related_papers(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Find similar papers for each paper's 'see also' recommendations.

    Returns up to five ranked rows per paper, with the exact cosine similarity of the two papers'
    TF-IDF vectors. The nearest-neighbour search is approximate and may miss a closer match.
    """
    return find_related_papers(stored_papers(spark, capture_dir))
