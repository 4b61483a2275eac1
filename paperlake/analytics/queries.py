"""Analytics queries over the stored papers in a capture."""

from pyspark.sql import DataFrame, SparkSession

from paperlake.analytics import authors, categories, text
from paperlake.operators.phrases import get_tracked_phrases
from paperlake.sources.capture import Capture, stored_papers


def category_growth(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Compute each primary category's monthly volume for charting.

    One row per category and month, zero-filled from the category's first paper to the last month in
    the dataset, with its monthly share, month-over-month and year-over-year growth, and running
    total.
    """
    return categories.compute_monthly_growth(stored_papers(spark, capture_dir))


def top_categories_by_month(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Rank primary categories by monthly paper count.

    One row per month and top-five category, with its rank in the previous calendar month. Ties
    share a rank.
    """
    return categories.rank_monthly_categories(stored_papers(spark, capture_dir))


def cross_listing_pairs(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Measure category overlap from cross-listed papers.

    One row per category pair with at least one shared paper, with the shared paper count, Jaccard
    index and lift relative to independence.
    """
    return categories.compute_category_overlap(stored_papers(spark, capture_dir))


def daily_submission_spikes(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Flag days with unusually high submission volume.

    One row per day with papers, with the mean of the previous 28 days as the baseline. A spike is
    more than twice the baseline. The first 28 days have no baseline.
    """
    return categories.detect_daily_spikes(stored_papers(spark, capture_dir))


def author_profiles(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Compute profile page metrics for each author name.

    One row per raw author name, with total, first-author and solo paper counts, the first and last
    submission times, and the most frequent primary category.
    """
    return authors.build_author_profiles(stored_papers(spark, capture_dir))


def top_authors_by_category(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Rank the most prolific authors in each primary category.

    Up to ten rows per category, ranked by paper count and then by name. `credit` weights each paper
    by 1 / its number of authors.
    """
    return authors.rank_top_authors(stored_papers(spark, capture_dir))


def author_cohort_retention(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Compute quarterly retention for cohorts of first-time authors.

    One row per cohort (quarter of first paper) and number of quarters elapsed, with the cohort size
    and the count and share of its authors who published in that quarter.
    """
    return authors.compute_cohort_retention(stored_papers(spark, capture_dir))


def team_size_by_year(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Summarize author team sizes by primary category and year.

    One row per primary category and year, over dated papers with authors: the mean, exact median
    and maximum team size, and the share of single-author papers.
    """
    return authors.compute_team_size_stats(stored_papers(spark, capture_dir))


def author_name_variants(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Build a lookup table that maps author name variants to a canonical spelling.

    One row per spelling that matches another when case, accents and whitespace are normalized.
    `preferred_name` is the variant with the most papers.
    """
    return authors.map_name_variants(stored_papers(spark, capture_dir))


def phrase_search(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Search for the tracked phrases in silver instead of the feed.

    One row per phrase and matching paper (case-insensitive), with a match flag for each of title,
    summary, authors and categories.
    """
    return text.find_phrase_mentions(
        stored_papers(spark, capture_dir), _load_phrases(spark, capture_dir)
    )


def phrase_trends(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Compute the monthly mention trend for each tracked phrase.

    One row per phrase and month with dated papers, with the count and share of papers that mention
    the phrase. Months with no mentions are included.
    """
    return text.compute_mention_shares(
        stored_papers(spark, capture_dir), _load_phrases(spark, capture_dir)
    )


def rising_title_words(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Find trending title words as candidates for phrase tracking.

    Up to twenty rows per quarter: the words with the largest quarter-over-quarter increase in share
    of papers.
    """
    return text.find_trending_words(stored_papers(spark, capture_dir))


def paper_search_ranked(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Rank papers for each tracked phrase by BM25 over title and summary.

    Up to twenty rows per phrase. A paper matches if it contains any of the phrase's words, in any
    order.
    """
    return text.rank_papers(
        stored_papers(spark, capture_dir), _load_phrases(spark, capture_dir)
    )


def _load_phrases(spark: SparkSession, capture_dir: str) -> list[str]:
    return get_tracked_phrases(Capture(spark, capture_dir).read("ingest_runs"))
