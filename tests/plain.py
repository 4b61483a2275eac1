"""Pure-Python reference implementations of record, page and file handling for testing Spark jobs."""

import json
import re
from datetime import datetime
from xml.etree import ElementTree

import regex

FIELDS = (
    "id",
    "title",
    "summary",
    "authors",
    "published",
    "primary_category",
    "categories",
)
DEFAULT_WATERMARK = datetime(2024, 1, 1)


def select_fields(row, *names, **extra_fields):
    return {name: row[name] for name in names} | extra_fields


def is_blank(value):
    return not (value.strip() if isinstance(value, str) else value)


def to_time(text):
    match = re.fullmatch(
        r"(?ai)(\d{4})-(\d\d?)-(\d\d?| \d)T(\d\d?):(\d\d?):(\d\d?)Z", text or ""
    )
    try:
        return datetime(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def time_of(record):
    return to_time(record["published"])


def get_year_month(record):
    return time_of(record).isoformat()[:7] if time_of(record) else None


def key_of(record):
    """Return the paper ID and version, or ('', 0) if the record has no paper ID."""
    versioned_id = (record["id"] or "").partition("/abs/")[2]
    paper_id, version = re.fullmatch(r"(?as)(.*?)(?:v(\d+))?", versioned_id).groups()
    return (paper_id, int(version or 0)) if paper_id else ("", 0)


def distinct_non_blank(values):
    return list(dict.fromkeys(value for value in values or [] if not is_blank(value)))


def authors_of(record):
    return distinct_non_blank(record["authors"])


def words_of(record):
    text = f"{record['title'] or ''} {record['summary'] or ''}"
    return regex.findall(r"[\p{L}\p{Nd}]+", text.lower())


def mentions_phrase(record, phrase):
    array_values = (record["authors"] or []) + (record["categories"] or [])
    texts = [record["title"], record["summary"], *array_values]
    return any(phrase.lower() in text.lower() for text in texts if text is not None)


def derive_columns(record):
    concatenated_columns = {
        f"{name}_str": ", ".join(
            text for text in record[name] or [] if text is not None
        )
        for name in ("authors", "categories")
    }
    return {
        "published_ts": time_of(record),
        "year_month": get_year_month(record),
        **concatenated_columns,
    }


def fault_of(record):
    missing = [
        name
        for name in ("id", "title", "authors", "published")
        if is_blank(record[name])
    ]
    if missing:
        return "missing_fields:" + ",".join(missing)
    return None if time_of(record) else "invalid_published_date"


def with_rejection_reasons(batch):
    first_valid_index = {
        r["id"]: i for i, r in reversed(list(enumerate(batch))) if not fault_of(r)
    }
    return [
        r
        | {
            "reason": fault_of(r)
            or (None if first_valid_index[r["id"]] == i else "duplicate_in_batch")
        }
        for i, r in enumerate(batch)
    ]


def get_accepted_records(batch, max_rejection_rate=0.2):
    """Return the valid records to load into bronze, or [] if the rejection rate is too high."""
    valid = [record for record in with_rejection_reasons(batch) if not record["reason"]]
    return (
        valid
        if valid and (len(batch) - len(valid)) / len(batch) <= max_rejection_rate
        else []
    )


def in_window(record, start, end):
    return start.replace(second=0) <= time_of(record).replace(second=0) <= end


def parse_page_entries(body):
    """Parse an XML feed page into records, or return None if it is malformed."""

    def find_children(element, name):
        return [child for child in element if child.tag.rpartition("}")[2] == name]

    def trim(text):
        return None if text is None else text.strip(" \t\r\n")

    def get_child_text(element, name):
        texts = ("".join(child.itertext()) for child in find_children(element, name))
        return trim(next(texts, None))

    def get_terms(element, name):
        return [trim(child.get("term")) for child in find_children(element, name)]

    def parse_entry(entry):
        author_names = [
            get_child_text(author, "name") for author in find_children(entry, "author")
        ]
        return {name: get_child_text(entry, name) for name in FIELDS} | {
            "authors": [name for name in author_names if name is not None],
            "primary_category": next(iter(get_terms(entry, "primary_category")), None),
            "categories": [
                term for term in get_terms(entry, "category") if term is not None
            ],
        }

    try:
        feeds = find_children([ElementTree.fromstring(body or "")], "feed")
    except ElementTree.ParseError:
        return None
    return (
        [parse_entry(entry) for entry in find_children(feeds[0], "entry")]
        if feeds
        else None
    )


def parse_file_objects(body):
    """Parse a file body into a list of JSON objects, or return None if it is malformed."""
    try:
        parsed = json.loads(body, parse_constant=int)
    except ValueError:
        return None
    objects = [parsed] if isinstance(parsed, dict) else parsed
    is_valid = isinstance(objects, list) and all(
        isinstance(item, dict) for item in objects
    )
    return objects if is_valid else None


def json_object_to_record(obj):
    def as_text(value):
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    def as_list(value):
        return [as_text(item) for item in value] if isinstance(value, list) else None

    array_fields = ("authors", "categories")
    return {
        name: (as_list if name in array_fields else as_text)(obj.get(name))
        for name in FIELDS
    }


def parse_page_records(pages):
    return [
        record | select_fields(page, "page_no", "run_no", pos=pos)
        for page in sorted(pages, key=lambda page: page["page_no"])
        for pos, record in enumerate(parse_page_entries(page["body"]) or [], 1)
    ]


def parse_file_records(files):
    return [
        json_object_to_record(obj)
        | select_fields(file, "file_no", "landed_at", pos=pos)
        for file in files
        for pos, obj in enumerate(parse_file_objects(file["body"]) or [], 1)
    ]


def latest_per_paper(records, sort_key):
    """Map each paper ID to its latest record by `sort_key`, skipping records with no paper ID."""
    return {key_of(r)[0]: r for r in sorted(records, key=sort_key) if key_of(r)[0]}


def latest_per_paper_from_files(files):
    records = parse_file_records(files)
    return latest_per_paper(
        records, lambda r: (r["landed_at"], r["file_no"], key_of(r)[1], r["pos"])
    )
