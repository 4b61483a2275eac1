"""Author name disambiguation: resolve the names on papers to persons.

A signature is one author name on one paper. Signatures are only matched within a block (`family`):
the same surname and first initial, ignoring case, accents, spacing and punctuation. Matching uses
the features (`clues`) their papers share: co-authors, subjects and title words. Every feature
contributes. Its weight is higher the fewer papers have it, and lower the more features of that
type the paper has, as in a large team.

1. A signature with only an initial is assigned the first name with the most shared feature weight.
2. Each feature votes for matching a signature to one representative signature with the same first
   name and feature. Two signatures match if their total weight reaches the threshold (`doubt`),
   which grows with the number of first names in the block. This keeps namesakes with little in
   common separate, and stops an initial from linking two different first names.

Persons are the connected components of the matches, so common names need no all-pairs comparison.

Each signature is shuffled once, with its features as an array, to the task that runs both steps for
its block. Only blocks that are too large for one task are shuffled by individual feature.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    log1p,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    regexp_substr,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from paperlake.functions.records import (
    explode_authors,
    listed_categories,
    extract_subject,
)
from paperlake.functions.text import plain_name, words
from paperlake.operators.components import connected_components
from paperlake.operators.sizing import repartition_for_row_count
from paperlake.operators.skew import HotKeys, lookup, with_group_aggregates
from paperlake.workspace import Staged, stage_and_clean_up, materialize

# Weight multiplier for each feature type, reflecting how reliably it identifies a person.
_COAUTHOR_TRUST = 3.0
_SUBJECT_TRUST = 1.0
_WORD_TRUST = 0.5
# Match threshold for a block with a single first name.
_MIN_MATCH_THRESHOLD = 0.25
_NAME_SUFFIX_PATTERN = r",? (?:jr|sr|ii|iii|iv)\.?\z"


def resolve_persons(papers: DataFrame) -> DataFrame:
    """Return one row per paper and author, with the person's ID, name and signature count."""

    def assign_persons() -> DataFrame:
        paper_count = papers.count()
        signatures = _build_signatures(papers)
        matches = _match_all_blocks(papers, signatures.filter("recurs"), paper_count)
        persons = connected_components(matches).toDF("signature", "person")
        names = signatures.select("signature", "paper_id", "author", "first_name")
        assignments = names.join(persons, "signature", "left")
        return assignments.withColumn("person", coalesce("person", "signature"))

    return _with_person_attributes(
        stage_and_clean_up(papers.sparkSession, assign_persons)
    )


def _build_signatures(papers: DataFrame) -> DataFrame:
    """Build the signatures, each with a unique ID and its block's statistics.

    `known_as` identifies a signature as a co-author. It hashes the blocking key, plus the first
    name if the block has more than one.
    """
    signature_cols = ["paper_id", "author", "team_size", "family", "first_name"]
    authorships = materialize(
        _with_name_parts(explode_authors(papers)).select(*signature_cols)
    )
    with_block_stats = with_group_aggregates(
        authorships,
        ["family"],
        ["paper_id"],
        first_names=greatest(count_distinct("first_name"), lit(1)),
        largest_paper=F.max(struct("team_size", "paper_id"))["paper_id"],
        recurs=count("*") > 1,
    )
    coauthor_key = xxhash64("family", when(col("first_names") > 1, col("first_name")))
    return materialize(
        with_block_stats.select(
            monotonically_increasing_id().alias("signature"),
            xxhash64("paper_id", "author").alias("lot"),
            *signature_cols,
            "largest_paper",
            "recurs",
            coauthor_key.alias("known_as"),
            (_MIN_MATCH_THRESHOLD + log("first_names")).alias("doubt"),
        )
    )


def _with_name_parts(authorships: DataFrame) -> DataFrame:
    """Add the hashed blocking key `family` (initial, surname, suffix) and hashed `first_name`.

    `first_name` is null unless the name is spelled out.
    """
    without_suffix = regexp_replace("plain", _NAME_SUFFIX_PATTERN, "")
    surname_last = regexp_replace(without_suffix, r"\A([^,]+),([^,]+)\z", "$2 $1")
    first_name = get("parts", 0)
    surname = try_element_at("parts", lit(-1))
    suffix = words(regexp_substr("plain", lit(_NAME_SUFFIX_PATTERN)))
    block_key = concat_ws(" ", substring(first_name, 1, 1), surname, suffix)
    return (
        authorships.withColumn("plain", plain_name("author"))
        .withColumn("parts", words(surname_last))
        .withColumn(
            "family",
            xxhash64(when(first_name.isNull(), col("plain")).otherwise(block_key)),
        )
        .withColumn("first_name", when(length(first_name) > 1, xxhash64(first_name)))
    )


def _match_all_blocks(
    papers: DataFrame, signatures: DataFrame, paper_count: int
) -> DataFrame:
    """Return the matching signature pairs in every block, handling skewed blocks separately."""
    topics = _collect_features(
        _build_topic_features(papers, paper_count), "topics", "paper_id"
    )
    coauthors = _collect_features(
        _build_coauthor_features(signatures, paper_count),
        "coauthors",
        "paper_id",
        "family",
    )
    features = flatten(array_compact(array("topics", "coauthors"))).alias("clues")
    staged = Staged(
        signatures.join(coauthors, ["paper_id", "family"], "left")
        .join(topics, "paper_id", "left")
        .select("family", "signature", "lot", "first_name", "doubt", features),
        clues=coalesce(F.sum(size("clues")), lit(0)),
    )
    hot_blocks = HotKeys.find(staged.rows, ["family"], staged.row_count)
    unskewed_df = (
        staged.rows.filter(~hot_blocks.is_hot()) if hot_blocks else staged.rows
    )
    matches = _match_signatures(
        repartition_for_row_count(unskewed_df, staged.metrics["clues"], "family"),
        _shared_features_in_partition,
    )
    if not hot_blocks:
        return matches
    hot_matches = _match_signatures(
        staged.rows.filter(hot_blocks.is_hot()), _shared_features_across_partitions
    )
    return matches.union(hot_matches.hint("rebalance", "left"))


def _collect_features(clues: DataFrame, output_col: str, *keys: str) -> DataFrame:
    feature = struct("value", col("weight").cast("decimal(18, 6)").alias("weight"))
    return (
        clues.repartition(*keys)
        .groupBy(*keys)
        .agg(collect_list(feature).alias(output_col))
    )


def _weight_features(
    clues: DataFrame, paper_count: int, **aggregates: Column
) -> DataFrame:
    """Weight each feature `value` by how unlikely another paper is to share it by chance.

    The odds are adjusted for `peers`, the number of features of that type on the paper. A value
    found on only one paper cannot produce a match, so its weight and `aggregates` are null.
    """
    with_counts = with_group_aggregates(
        clues, ["value"], ["paper_id"], least_size=2, papers=count("*"), **aggregates
    )
    odds = (paper_count - col("papers")) / (col("papers") * col("peers"))
    weight = (col("trust") * log1p(odds)).cast("decimal(9, 6)").alias("weight")
    return with_counts.select(
        *clues.drop("peers", "trust").columns, weight, *aggregates
    )


def _build_topic_features(papers: DataFrame, paper_count: int) -> DataFrame:
    """Return the weighted subject and title word features of each paper."""

    def explode_terms(terms: Column, type_weight: float) -> DataFrame:
        paper_terms = papers.select("paper_id", array_distinct(terms).alias("texts"))
        exploded = paper_terms.select(
            "paper_id", size("texts").alias("peers"), explode("texts")
        )
        return exploded.withColumns(
            {"value": xxhash64(lit(type_weight), "col"), "trust": lit(type_weight)}
        )

    subjects = transform(
        listed_categories(), lambda category: lower(extract_subject(category))
    )
    topics = explode_terms(subjects, _SUBJECT_TRUST).union(
        explode_terms(words("title"), _WORD_TRUST)
    )
    return _weight_features(topics.drop("col"), paper_count).filter(
        "weight IS NOT NULL"
    )


def _build_coauthor_features(signatures: DataFrame, paper_count: int) -> DataFrame:
    """Return the weighted co-author features per paper and block that another paper could share.

    Each block's largest paper is excluded from pair generation and only probed for the co-authors
    on the block's other papers. No shared co-author is lost, and a huge one-off team generates no
    pairs. Neither does a recurring one: co-authors who appear on exactly the same papers are
    collapsed into a `circle`, a single feature with their combined weight.
    """
    coauthorships = signatures.filter("team_size > 1")
    raw_features = coauthorships.select(
        "paper_id",
        "family",
        "largest_paper",
        col("known_as").alias("value"),
        (col("team_size") - 1).alias("peers"),
        lit(_COAUTHOR_TRUST).alias("trust"),
    )
    paper_set_hash = bit_xor(xxhash64("paper_id", "peers"))
    weighted_features = materialize(
        _weight_features(raw_features.distinct(), paper_count, circle=paper_set_hash)
    )
    circle_sizes = (
        weighted_features.dropna(subset="circle")
        .groupBy("paper_id", "circle", "weight")
        .count()
    )

    own_block_count = size(
        F.filter("own", lambda member: member.circle == col("circle"))
    )
    prefix_features = materialize(
        weighted_features.filter("paper_id != largest_paper")
        .repartition("paper_id")
        .groupBy("paper_id", "family", "largest_paper")
        .agg(collect_set(struct("circle", "value")).alias("own"))
        .join(circle_sizes, "paper_id")
        .withColumn("others", col("count") - own_block_count)
        .filter("others > 0")
        .drop("own")
    )
    probes = prefix_features.selectExpr(
        "largest_paper AS paper_id", "family", "circle", "others"
    ).distinct()
    largest_paper_features = lookup(
        probes, circle_sizes, ["paper_id", "circle"], ["family"]
    )
    weight = (col("weight") * col("others")).cast("decimal(18, 6)").alias("weight")
    features = prefix_features.drop("largest_paper").unionByName(largest_paper_features)
    return features.select("paper_id", "family", col("circle").alias("value"), weight)


def _shared_features_in_partition(clues: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the rows whose feature (`clue`) occurs more than once, with per-feature aggregates.

    Expects the input to be partitioned by block already.
    """
    feature_window = Window.partitionBy("family", "clue")
    columns = {
        name: agg.over(feature_window)
        for name, agg in {"uses": count("*"), **aggregates}.items()
    }
    return clues.withColumns(columns).filter("uses > 1").drop("uses")


def _shared_features_across_partitions(
    clues: DataFrame, **aggregates: Column
) -> DataFrame:
    """Skew-safe `_shared_features_in_partition`, for blocks or features too large for one task."""
    with_counts = with_group_aggregates(
        materialize(clues),
        ["clue"],
        ["signature"],
        least_size=2,
        uses=count("*"),
        **aggregates,
    )
    return with_counts.filter("uses > 1").drop("uses")


def _match_signatures(
    signatures: DataFrame, find_shared_features: Callable[..., DataFrame]
) -> DataFrame:
    """Return the signature pairs (`left`, `right`) whose shared feature weight meets the threshold."""
    exploded = signatures.select("*", inline("clues"))
    features = exploded.withColumn("clue", xxhash64("family", "value")).drop(
        "clues", "value"
    )
    with_first_names = _infer_first_names(
        find_shared_features(
            features, guess=F.min("first_name"), other=F.max("first_name")
        )
    )
    keyed_by_name = with_first_names.withColumn(
        "clue", xxhash64("clue", "first_name")
    ).drop("first_name")
    return (
        find_shared_features(keyed_by_name, left=min_by("signature", "lot"))
        .filter("left != signature")
        .groupBy("family", "left", col("signature").alias("right"), "doubt")
        .agg(F.sum("weight").alias("evidence"))
        .filter("evidence >= doubt")
        .select("left", "right")
    )


def _infer_first_names(clues: DataFrame) -> DataFrame:
    """Assign initial-only signatures the best-supported first name, unless there is a tie.

    A feature counts only if it maps to a single first name, meaning that its minimum (`guess`)
    equals its maximum (`other`).
    """
    unambiguous_name = expr("if(first_name IS NULL AND guess = other, guess, NULL)")
    support = F.sum("weight").over(Window.partitionBy("family", "signature", "guess"))
    signature_window = Window.partitionBy("family", "signature")
    has_guess = isnotnull("guess")
    max_top_name = F.max(when(has_guess, struct("support", "guess"))).over(
        signature_window
    )["guess"]
    min_top_name = F.min(when(has_guess, struct(-col("support"), "guess"))).over(
        signature_window
    )["guess"]
    return (
        clues.withColumn("guess", unambiguous_name)
        .withColumn("support", support)
        .withColumn(
            "first_name",
            coalesce("first_name", when(max_top_name == min_top_name, max_top_name)),
        )
        .drop("guess", "other", "support")
    )


def _with_person_attributes(assignments: Staged) -> DataFrame:
    """Add each person's ID, canonical name and signature count.

    The ID is their smallest "paper_id/author" string, and the name is their most frequent spelling,
    preferring full first names over initials.
    """
    # Break frequency ties by length, since the shortest spelling has the least extra whitespace.
    name_order = struct("is_initial", -col("papers"), length("author"), "author")
    persons = (
        assignments.rows.groupBy(
            "person", "author", isnull("first_name").alias("is_initial")
        )
        .agg(count("*").alias("papers"), F.min("paper_id").alias("paper_id"))
        .groupBy("person")
        .agg(
            F.min(concat_ws("/", "paper_id", "author")).alias("person_id"),
            min_by("author", name_order).alias("person_name"),
            F.sum("papers").alias("person_signatures"),
        )
    )
    hot_keys = HotKeys.find(assignments.rows, ["person"], assignments.row_count)
    return hot_keys.join(assignments.rows, persons, ["signature"]).select(
        "paper_id", "author", "person_id", "person_name", "person_signatures"
    )
