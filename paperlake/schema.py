"""The paper record schema shared by all layers."""

from pyspark.sql import DataFrame

# The seven record fields, in schema order.
FIELD_TYPES = {
    "id": "string",
    "title": "string",
    "summary": "string",
    "authors": "array<string>",
    "published": "string",
    "primary_category": "string",
    "categories": "array<string>",
}
RECORD_FIELDS = tuple(FIELD_TYPES)
LIST_FIELDS = ("authors", "categories")
# Fields that must not be blank, in the order they appear in a rejection reason.
REQUIRED_FIELDS = ("id", "title", "authors", "published")
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()
)

# A record's position in the feed: a sequence number, or a page number and an offset in that page.
ORDER_COLUMNS = ("record_no", "page_no", "pos")
_FEED_SCHEMA = (
    f"run_no bigint, record_no bigint, page_no bigint, pos int, {RECORD_SCHEMA}"
)
# `delivered_at` is the time the lake first received the run. Replays do not change it.
BRONZE_SCHEMA = f"{_FEED_SCHEMA}, delivered_at timestamp"
REJECTED_SCHEMA = f"{_FEED_SCHEMA}, rejection_reason string"


def get_feed_order_columns(records: DataFrame) -> list[str]:
    """Return the columns that sort the records in feed order."""
    order_columns = [name for name in ORDER_COLUMNS if name in records.columns]
    if not order_columns:
        raise ValueError("feed records need a record_no column, or page_no and pos")
    return order_columns
