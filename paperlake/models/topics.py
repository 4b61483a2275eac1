"""Text-based topic clustering using spherical k-means over hashed TF-IDF vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    lit,
    sort_array,
    struct,
)

from paperlake.functions.text import words
from paperlake.operators.ranking import top_n_per_group
from paperlake.operators.skew import broadcast_if_small
from paperlake.workspace import Staged, materialize

_KMEANS_ITERATIONS = 10
# Each task emits partial sums for all centroids in every iteration, so keep partitions large.
_PAPERS_PER_TASK = 200_000
_WORDS_PER_TOPIC = 5
# Cosine distance is undefined for a zero vector, so even words in every paper need a nonzero IDF.
_MIN_WEIGHT = 1e-6


def assign_topics(
    papers: DataFrame, topic_count: int = 30, num_features: int = 2**14, seed: int = 0
) -> DataFrame:
    """Assign each paper a topic with its size and keywords, or nulls if the paper has no words.

    The full vocabulary is used. Hashing it to `num_features` bounds the size of the centroids
    broadcast to every task, to 4 MB by default.
    """
    tokenized = papers.select("paper_id", words("title", "summary").alias("words"))
    hashing_tf = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=num_features, binary=True
    )
    has_words = array_size("words") > 0
    with Staged(hashing_tf.transform(tokenized), worded=count_if(has_words)) as staged:
        assigned = staged.rows.filter(~has_words).withColumn(
            "topic_no", lit(None).cast("int")
        )
        if staged.metrics["worded"]:
            parallelism = papers.sparkSession.sparkContext.defaultParallelism
            num_partitions = max(staged.row_count // _PAPERS_PER_TASK, parallelism)
            clustered = _cluster_texts(
                staged.rows.filter(has_words).coalesce(num_partitions),
                topic_count,
                seed,
            )
            assigned = assigned.unionByName(clustered)
        assigned = materialize(assigned.drop("hashed"))

    topic_papers = assigned.filter("topic_no IS NOT NULL")
    topic_sizes = topic_papers.groupBy("topic_no").agg(count("*").alias("topic_size"))
    topics = broadcast_if_small(
        topic_sizes.join(_extract_topic_keywords(topic_papers), "topic_no"), topic_count
    )
    return assigned.join(topics, "topic_no", "left").select(
        "paper_id", "topic_no", "topic_size", "topic_words"
    )


def _cluster_texts(texts: DataFrame, topic_count: int, seed: int) -> DataFrame:
    idf_weights = IDF(inputCol="hashed").fit(texts).idf + _MIN_WEIGHT
    idf_scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="hashed", outputCol="features"
    )
    vectors = idf_scaler.transform(texts)
    kmeans = KMeans(
        k=topic_count,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=_KMEANS_ITERATIONS,
        seed=seed,
        predictionCol="topic_no",
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")


def _extract_topic_keywords(topic_papers: DataFrame) -> DataFrame:
    """Return each topic's keywords: words that are frequent in its papers and rare elsewhere."""
    doc_freqs = (
        topic_papers.select("topic_no", explode(array_distinct("words")).alias("word"))
        .groupBy("topic_no", "word")
        .agg(count("*").alias("papers"))
    )
    share_in_topic = col("papers") / F.sum("papers").over(Window.partitionBy("word"))
    scored = doc_freqs.withColumn("fit", col("papers") * share_in_topic)
    top_words = top_n_per_group(
        scored, ["topic_no"], [desc("fit"), "word"], _WORDS_PER_TOPIC
    )
    ranked_words = sort_array(collect_list(struct("rank_no", "word")))["word"]
    return top_words.groupBy("topic_no").agg(
        concat_ws(" ", ranked_words).alias("topic_words")
    )
