"""PageRank on the bipartite author-paper graph: scores propagate from authors to papers and back."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, monotonically_increasing_id

from paperlake.network.authorships import Network
from paperlake.workspace import Staged, materialize

_STEPS_PER_STAGE = 4


def compute_influence(
    papers: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute each author's PageRank score, with a guaranteed relative error of at most `tolerance`.

    Solves score = 1 - damping + damping * incoming_score. The transition matrix is similar to a
    positive semi-definite matrix, so Chebyshev acceleration applies and needs about a third of the
    steps of power iteration. Author names are replaced with numeric IDs while iterating.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie in [0, 1) and the tolerance must be positive"
        )
    with Network.of(papers) as network_by_name:
        author_id = monotonically_increasing_id()
        authors = materialize(network_by_name.authors().withColumn("number", author_id))
        network_by_id = Network(
            network_by_name.with_authors(authors).withColumn("author", col("number"))
        )
    with network_by_id:
        scores = _solve_scores(network_by_id, damping, tolerance).selectExpr(
            "author AS number", "score"
        )
    return authors.join(scores, "number").drop("number")


def _solve_scores(network: Network, damping: float, tolerance: float) -> DataFrame:
    coefficients = _chebyshev_coefficients(damping)

    def run_stage(scores: DataFrame) -> Staged:
        for weight, relaxation in islice(coefficients, _STEPS_PER_STAGE):
            relaxed_score = col("score") + relaxation * col("residual")
            next_score = weight * relaxed_score + (1 - weight) * col("previous")
            updated_scores = scores.withColumns(
                {"score": next_score, "previous": col("score")}
            )
            scores = _with_residual(network, updated_scores, damping)
        return _stage_scores(scores)

    initial_state = {"score": lit(1.0), "previous": lit(1.0), "residual": lit(0.0)}
    stage = run_stage(network.authors().withColumns(initial_state))
    while _relative_error_bound(stage, damping) > tolerance:
        with stage as previous_stage:
            stage = run_stage(previous_stage.rows)
    return stage.rows


def _with_residual(network: Network, scores: DataFrame, damping: float) -> DataFrame:
    """Propagate the scores once and compute each author's residual.

    Author state is carried on the authorship rows to avoid joining it back afterwards.
    """
    state_cols = ["paper_count", "score", "previous"]
    paper_contribution = avg(col("score") / col("paper_count")).over(
        Window.partitionBy("paper_no")
    )
    return (
        network.with_authors(scores.select("author", *state_cols).hint("merge"))
        .withColumn("paid_out", paper_contribution)
        .groupBy("author")
        .agg(
            *(F.max(name).alias(name) for name in state_cols),
            (1 - damping + damping * F.sum("paid_out") - F.max("score")).alias(
                "residual"
            ),
        )
    )


def _stage_scores(scores: DataFrame) -> Staged:
    return Staged(
        scores,
        residual=F.max(F.abs("residual")),
        residual_per_paper=F.max(F.abs("residual") / col("paper_count")),
        score_per_paper=F.min(col("score") / col("paper_count")),
    )


def _relative_error_bound(stage: Staged, damping: float) -> float:
    """Return an upper bound on the relative error of any score.

    The inverse of the system matrix is non-negative. It maps a constant vector to a multiple of the
    solution and the paper counts to a multiple of themselves, so each gives an error bound.
    """
    if not stage.row_count:
        return 0.0
    metrics = stage.metrics
    bound = metrics["residual"]
    if metrics["score_per_paper"] > 0:
        bound = min(bound, metrics["residual_per_paper"] / metrics["score_per_paper"])
    return bound / (1 - damping)


def _chebyshev_coefficients(damping: float) -> Iterator[tuple[float, float]]:
    """Yield the weight and relaxation factor of each step, for eigenvalues in [0, `damping`].

    The first step only computes the residual. The second is unaccelerated, which removes most of
    the error from the uniform initial scores. Later steps follow the Chebyshev recurrence.
    """
    yield from [(1.0, 1.0)] * 2
    relaxation = 2 / (2 - damping)
    spectral_radius = damping / (2 - damping)
    yield 1.0, relaxation
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight, relaxation
