"""Silver jobs that run on a captured dataset. Any writes go to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from paperlake.functions.records import with_paper_key, paper_id
from paperlake.lake import Lake
from paperlake.schema import RECORD_FIELDS
from paperlake.silver import changes
from paperlake.silver.columns import (
    DERIVED_COLUMNS,
    Precedence,
    from_bronze_rows,
    with_derived_columns,
)
from paperlake.silver.key_filter import (
    KEY_FILTER_TABLE,
    build_key_filter,
    with_maybe_stored,
)
from paperlake.silver.table import SILVER_TABLE, SilverTable
from paperlake.sources.capture import Capture
from paperlake.streaming.silver import SCHEMA_EVOLUTION_FIELDS, load_files


def silver_derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the derived columns that silver adds to each bronze row.

    Returns one row per bronze row, including duplicates, with the paper id, the parsed timestamp
    and its month, the lists as strings, and the ingestion time. A malformed id or date yields an
    empty or null value instead of an error.
    """
    rows = with_derived_columns(Capture(spark, folder).read("bronze_records"))
    return rows.select(
        "row_no", "batch_id", paper_id().alias("paper_id"), *DERIVED_COLUMNS
    )


def silver_batch_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each bronze batch by paper ahead of the merge.

    Returns one row per batch and paper: the highest version, with ties going to the latest row,
    along with the number of distinct candidate rows. Rows without a valid paper id are dropped.
    """
    return changes.build_dedupe_report(Capture(spark, folder).read("bronze_records"))


def silver_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all pending bronze rows into the stored papers in a single commit.

    Returns one row per paper, marked 'inserted', 'updated' or 'kept'. The latest batch overwrites
    the entire row, even with an older version. Rows without a paper id are quarantined.
    """
    silver, pending = _load_silver_and_pending(spark, folder)
    commit = silver.merge(pending, "waiting")
    merged = silver.table.read_with_actions(commit.commit_no)
    return merged.select("paper_id", *RECORD_FIELDS, "batch_id", "merge_action")


def silver_merge_newest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all pending bronze rows without downgrading any paper's version.

    Returns one row per paper, with its version and its `origin` ('stored' or 'bronze'). For equal
    versions, the later delivery takes precedence.
    """
    silver, pending = _load_silver_and_pending(spark, folder, Precedence.NEWEST_VERSION)
    silver.merge(pending, "waiting")
    origin = col("arrival.source").alias("origin")
    return silver.read().select(
        "paper_id", "version_no", *RECORD_FIELDS, "batch_id", origin
    )


def silver_commit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver from scratch with one commit per bronze batch, and return the audit log.

    Returns one row per commit with its operation and timestamp, the counts of input, keyless,
    inserted and updated rows, and the table's resulting row count.
    """
    silver = SilverTable.of(Lake.scratch(spark))
    silver.merge_batches(
        from_bronze_rows(Capture(spark, folder).read("bronze_records"))
    )
    return silver.history()


def silver_as_of_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Use time travel on the stored table to reproduce what a dashboard showed after each load.

    Commit 0 holds the stored papers, and each bronze batch adds a commit. Returns one row per
    commit and paper in that commit's snapshot.
    """
    silver, pending = _load_silver_and_pending(spark, folder)
    silver.merge_batches(pending)
    snapshots = silver.as_of(range(silver.table.head().commit_no + 1))
    return snapshots.select("commit_no", "paper_id", *RECORD_FIELDS, "batch_id")


def silver_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Add the feed's new fields to the silver schema and load them from bronze files.

    Returns one row per paper. A new column is null for previously stored rows, and where the
    retained record's value is missing or has a different type.
    """
    capture = Capture(spark, folder)
    lake = Lake.scratch(spark)
    silver = SilverTable.of(lake)
    silver.adopt(capture.read("stored_papers"))
    load_files(
        lake,
        capture.stream("bronze_files", spread=True),
        silver,
        SCHEMA_EVOLUTION_FIELDS,
    )
    return silver.read().select(
        "paper_id", *RECORD_FIELDS, *(field.column for field in SCHEMA_EVOLUTION_FIELDS)
    )


def silver_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back the latest bronze batch after merging it.

    The batch is merged in its own commit, and the previous snapshot is restored without rereading
    bronze. Returns one row per paper in the restored table.
    """
    silver, pending = _load_silver_and_pending(spark, folder)
    (latest_batch_id,) = pending.agg(F.max("batch_id")).first()
    if latest_batch_id is not None:
        silver.merge(
            pending.filter(col("batch_id") < latest_batch_id),
            f"before-batch-{latest_batch_id}",
        )
        silver.merge(
            pending.filter(col("batch_id") == latest_batch_id),
            f"batch-{latest_batch_id}",
        )
        silver.undo_last_commit()
    return silver.read().select("paper_id", *RECORD_FIELDS, "batch_id")


def silver_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Build a per-batch change data feed for downstream consumers.

    Returns one row per batch and new or changed paper, with the names of the changed fields and
    whether the version was downgraded. An identical redelivery produces no row.
    """
    read = Capture(spark, folder).read
    return changes.build_change_feed(read("bronze_records"), read("stored_papers"))


def silver_category_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reclassifications made by merges, which explain shifts in historical trends.

    Returns one row per pair of old and new primary category, either of which may be null, with
    the counts of changes, distinct papers, and changes that came with a version downgrade.
    """
    read = Capture(spark, folder).read
    return changes.count_reclassifications(
        read("bronze_records"), read("stored_papers")
    )


def paper_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the versions that silver overwrites as a Type 2 slowly changing dimension.

    Returns one row per paper and period of consecutive deliveries of one version, valid from its
    first landing time until the next period starts. A version that reappears starts a new period.
    """
    periods = changes.build_version_history(
        Capture(spark, folder).read("bronze_records")
    )
    return Lake.scratch(spark).table("paper_versions").overwrite(periods)


def approx_known_paper_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Check pending papers against a stored Bloom filter of silver's keys.

    Returns one row per paper in bronze. If `maybe_stored` is false, the paper is definitely new.
    The false positive rate is about 0.1%.
    """
    read = Capture(spark, folder).read
    key_filter = Lake.scratch(spark).table(KEY_FILTER_TABLE)
    build_key_filter(key_filter, read("stored_papers"))
    bronze_row_count = count_distinct("row_no").alias("bronze_rows")
    pending = (
        with_paper_key(read("bronze_records")).groupBy("paper_id").agg(bronze_row_count)
    )
    return with_maybe_stored(key_filter, pending)


def _load_silver_and_pending(
    spark: SparkSession, folder: str, precedence: Precedence = Precedence.LAST_ARRIVAL
) -> tuple[SilverTable, DataFrame]:
    capture = Capture(spark, folder)
    silver = SilverTable.at(spark, Lake.scratch(spark).path(SILVER_TABLE), precedence)
    silver.adopt(capture.read("stored_papers"))
    return silver, from_bronze_rows(capture.read("bronze_records"))
