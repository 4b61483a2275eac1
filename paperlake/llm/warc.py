"""WARC 1.1 records (ISO 28500), represented as rows with a single binary `record` column.

A record consists of a *head*, a payload and two CRLFs. The head is the WARC header, followed by
the HTTP header if the record contains an HTTP message.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    decode,
    expr,
    instr,
    least,
    left,
    length,
    lit,
    lpad,
    md5,
    nullif,
    position,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    translate,
    when,
)

from paperlake.operators.skew import HotKeys, lookup
from paperlake.workspace import Staged

_LINE_END = "\r\n"
RECORD_END = 2 * _LINE_END

_HTTP_RESPONSE_HEADER = (
    f"HTTP/1.1 200 OK{_LINE_END}Content-Type: text/html; charset=utf-8{RECORD_END}"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base32hex alphabet produced by Spark's `conv`, and the standard RFC 4648 base32 alphabet.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_BATCH_BYTES = 2**23


def build_warc_records(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    date: datetime = datetime.fromtimestamp(0, UTC),
) -> DataFrame:
    """Build one record per page (`page_id`, `url`, `html`), with the UTF-8 HTML as its payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest
    id becomes a response record, and the others become revisit records with no payload. Ties on
    id are broken by the highest record id, and duplicate rows produce identical records.

    Null HTML is treated as empty, a null URL becomes `about:blank`, and a null id sorts lowest.
    Line breaks in URLs are escaped. HTML is never truncated, extra columns are ignored, and empty
    input produces empty output.
    """
    payload = coalesce("html", lit("")).cast("binary")
    url = coalesce("url", lit("about:blank"))
    escaped_url = replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    captures_df = pages.select(
        "page_id", escaped_url.alias("url"), payload.alias("payload")
    )
    captures_df = captures_df.withColumn("address", sha2("payload", 256))
    captures_df = captures_df.withColumn(
        "record_id", _build_record_urn("page_id", "url", "address")
    )
    latest_capture = F.max(struct("page_id", "record_id", "url"))
    originals = Staged(
        captures_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("address")
        .agg(latest_capture.alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    joined_df = lookup(
        captures_df,
        originals.rows,
        ["address"],
        ["page_id"],
        "left",
        originals.row_count,
    )

    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_date = lit(date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    header_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(body) + len(_HTTP_RESPONSE_HEADER),
    }
    header_lines = (
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in header_fields.items()
    )
    head = concat_ws(
        _LINE_END, lit("WARC/1.1"), *header_lines, lit(""), lit(_HTTP_RESPONSE_HEADER)
    )
    return joined_df.withColumn("sha1", F.sha1("payload")).select(
        joined(head.cast("binary"), body)
    )


def joined(head: Column, payload: Column) -> Column:
    """Concatenate a head, a payload and the record terminator into a `record` column."""
    return concat(head, payload, lit(RECORD_END.encode())).alias("record")


def split(records: DataFrame) -> DataFrame:
    """Split each record into `head` and `payload`. Skips nulls and fails on malformed records."""
    text = col("text")
    terminator_length = len(RECORD_END)
    is_framed = text.startswith("WARC/") & text.endswith(RECORD_END)
    is_http = get_header_field(left(text, "warc"), "Content-Type").ilike(
        "application/http%"
    )
    http_header_end = (
        position(lit(RECORD_END), text, col("warc") + 1) + terminator_length - 1
    )
    head_size = (
        when(~is_framed | (col("warc") > col("size")), raise_error("not a WARC record"))
        .when(is_http, least(http_header_end, "size"))
        .otherwise(col("warc"))
    )
    return (
        records.filter(col("record").isNotNull())
        # ISO-8859-1 maps each byte to one character, so string positions are byte offsets.
        .select("record", decode("record", "ISO-8859-1").alias("text"))
        .withColumn("warc", instr(text, RECORD_END) + terminator_length - 1)
        .withColumn("size", length("record") - terminator_length)
        .select("record", "size", head_size.alias("head_size"))
        .select(
            substring("record", 1, "head_size").alias("head"),
            expr("substring(record, head_size + 1, size - head_size)").alias("payload"),
        )
    )


def get_header_field(head: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null. Field names are case-insensitive."""
    header = substring_index(head.cast("string"), RECORD_END, 1)
    return nullif(
        regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def build_warc_index(records: DataFrame) -> DataFrame:
    """Index the records, computing payload size and digest from the bytes rather than the header.

    Returns `page_id`, `payload_bytes`, `payload_digest` (base32 SHA-1), `record_type`, `refers_to`
    and `url`. A revisit reports the payload size and digest of the record it refers to, and that
    record's page id in `refers_to`. All three are null if the referenced record is missing.
    """
    head = col("head")
    parsed = Staged(
        split(records).select(
            get_header_field(head, "Page-ID").try_cast("bigint").alias("page_id"),
            length("payload").cast("bigint").alias("payload_bytes"),
            F.sha1("payload").alias("sha1"),
            get_header_field(head, "WARC-Type").alias("record_type"),
            get_header_field(head, "WARC-Target-URI").alias("url"),
            get_header_field(head, "WARC-Record-ID").alias("record_id"),
            get_header_field(head, "WARC-Refers-To").alias("target"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals_df = parsed.rows.filter(~is_revisit)
    targets_df = originals_df.select(
        col("record_id").alias("target"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "sha1",
    ).dropDuplicates(["target"])
    revisits_df = parsed.rows.filter(is_revisit).drop("payload_bytes", "sha1")
    hot_keys = HotKeys.find(revisits_df, ["target"], parsed.row_count)
    resolved_df = hot_keys.join(
        revisits_df, Staged(targets_df).rows, ["record_id"], "left"
    )
    return originals_df.unionByName(resolved_df, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        _hex_to_base32(col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def write_warc_files(records: DataFrame, output_dir: str) -> None:
    """Write the records to a new directory as gzipped WARC files, one per partition."""
    unterminated_record = substring(
        "record", 1, length("record") - len(RECORD_END)
    ).cast("string")
    lines_df = records.filter(col("record").isNotNull()).select(unterminated_record)
    lines_df.write.text(output_dir, compression="gzip", lineSep=RECORD_END)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files.

    Each task holds one file's raw bytes in memory at a time. A file truncated mid-record raises
    an error.
    """
    contents_df = spark.read.format("binaryFile").load(path).select("content")
    return contents_df.mapInArrow(_parse_warc_files, "record binary")


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for content in (value.as_py() for batch in batches for value in batch["content"]):
        stream = io.BytesIO(content)
        for record in _iter_records(
            gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream
        ):
            buffer.append(record)
            buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch({"record": buffer})
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch({"record": buffer})


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    terminator = RECORD_END.encode()
    while header := stream.readline():
        while not header.endswith(terminator) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(terminator)) != terminator:
            raise ValueError(f"not a whole WARC record: {header[:200]!r}")
        yield header + block + terminator


def _build_record_urn(*columns: str) -> Column:
    """Build a name-based UUID URN, so the same capture always gets the same record id."""
    digest = md5(concat_ws(" ", *columns))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to base32, mapping every ten hex digits to eight characters."""
    chunks = (
        lpad(conv(sha1.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 40, 10)
    )
    return translate(concat(*chunks), _BASE32HEX_DIGITS, _BASE32_DIGITS)
