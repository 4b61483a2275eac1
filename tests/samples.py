"""Test data builders for records, pages and captures. All names, text and errors are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape, quoteattr

from tests.plain import FIELDS

PAPER_URL_PREFIX = "http://papers.example/abs/"
START = datetime(2024, 1, 1, tzinfo=UTC)
PHRASES = (
    "artificial intelligence",
    "velorian lattice",
    "Mørvane 50%/x=y",
    "never mentioned",
)


def record(paper="1v1", **fields):
    """A sound record that mentions 'artificial intelligence', with any fields replaced."""
    return {
        "id": PAPER_URL_PREFIX + paper,
        "title": f"Paper {paper}",
        "summary": "On artificial intelligence.",
        "authors": ["Ana Berg"],
        "published": "2024-01-10T10:00:00Z",
        "primary_category": "cogn.RS",
        "categories": ["cogn.RS"],
    } | fields


def make_page_body(records):
    def render_entry(fields):
        text_elements = [
            f"<{name}>{escape(fields[name])}</{name}>"
            for name in ("id", "title", "summary", "published")
            if fields[name] is not None
        ]
        names = [
            a and f"<name>{escape(a)}</name>" or "" for a in fields["authors"] or []
        ]
        terms = [("category", term) for term in fields["categories"] or []]
        terms.append(("x:primary_category", fields["primary_category"]))
        tags = [
            f"<{tag} term={quoteattr(term)}/>"
            for tag, term in terms
            if term is not None
        ]
        return "".join(
            text_elements + [f"<author>{name}</author>" for name in names] + tags
        )

    entries = "".join(f"\n <entry>{render_entry(fields)}</entry>" for fields in records)
    return f'<?xml version="1.0"?>\n<feed xmlns="urn:feed" xmlns:x="urn:more">{entries}</feed>\n'


def make_file_body(records):
    return json.dumps([{name: r[name] for name in FIELDS} for r in records], indent=2)


def make_edge_case_tables(seed=7):
    """Generate the tables of a small capture with edge-case values and skewed keys.

    One paper, one run and one author each appear in about a third of the records.
    """
    rng = random.Random(seed)
    vocabulary = [f"w{number}" for number in range(40)] + [
        "Übung",
        "文字",
        "3D",
        "a<b&c",
    ]
    names = [
        f"{given} {family}" for given in ("Ana", "Bo", "Cy") for family in "PQRSTUVWXYZ"
    ]
    names += [
        "A. P",
        "ANA  P",
        "Ána P",
        "A\N{COMBINING ACUTE ACCENT}na P",
        "𝒜 Q",
        "ａ Q",
        "???",
    ]
    blanks = [None, "", " ", "\t\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}"]
    categories = ["cogn.RS", "cogn.LN", "numa.GT", "flux-th", "COGN.RS", ".x"]
    edge_case_ids = [
        PAPER_URL_PREFIX,
        PAPER_URL_PREFIX + "v3",
        "7v1",
        PAPER_URL_PREFIX + "old/7",
        PAPER_URL_PREFIX + "a/abs/bv2v010",
        PAPER_URL_PREFIX + "7v1 ",
    ]
    edge_case_dates = [
        "2024-1- 5t1:2:3z",
        "2024-02-30T00:00:00Z",
        "2024-01-05",
        " 2024-01-05 10:00:00.25+18:00\n",
        "2024-01-05T10:00:00-18:01",
        "0001-01-01T00:00:00+01:00",
        "9999-12-31T23:59:59-01:00",
        "2024-01-05T10:00:60Z",
        "2024-01-04T17:42:00Z",
        "2024-03-01T00:00:59Z",
        "2023-03-12T02:30:00Z",
        "1969-12-31T23:59:59Z",
    ]

    def maybe_replace(default, alternatives, probability=0.04):
        return rng.choice(alternatives) if rng.random() < probability else default

    def random_timestamp(days):
        return START + timedelta(
            microseconds=rng.randrange(days * 24 * 4) * 900_000_000 - 1
        )

    def random_text(word_count):
        words = rng.choices(vocabulary, k=word_count) + [
            maybe_replace("", PHRASES[:3], 0.6).upper()
        ]
        return " ".join(words)

    def random_record(first_day, days):
        published_at = START + timedelta(
            days=first_day, seconds=rng.randrange(days * 86_400)
        )
        paper_id = maybe_replace(rng.randrange(150), [0], 0.33)
        authors = rng.choices(names, k=rng.randint(1, 3)) + [
            maybe_replace(None, ["The Hub"], 0.33)
        ]
        return {
            "id": maybe_replace(
                f"{PAPER_URL_PREFIX}{paper_id}v{rng.randint(1, 400)}",
                blanks + edge_case_ids,
                0.06,
            ),
            "title": maybe_replace(
                maybe_replace(random_text(3), ["Same title", "same\n TITLE"], 0.2),
                blanks,
            ),
            "summary": maybe_replace(random_text(12), blanks, 0.1),
            "authors": maybe_replace(authors, [None, [], [None], [" ", "Solo"]]),
            "published": maybe_replace(
                f"{published_at:%Y-%m-%dT%H:%M:%SZ}", blanks + edge_case_dates, 0.1
            ),
            "primary_category": maybe_replace(rng.choice(categories), blanks, 0.1),
            "categories": maybe_replace(
                rng.choices(categories + blanks, k=3), [None, []], 0.1
            ),
        }

    def random_records(count):
        return [random_record(-3, 65) for _ in range(count)]

    def random_run_no():
        return maybe_replace(rng.randint(1, 9), [2], 0.33)

    runs = [
        {
            "run_no": number,
            "run_id": f"run__{number}:00+00:00",
            "phrase": PHRASES[number % 4],
            "logical_date": START + timedelta(days=7 * number - 8, seconds=30),
            "max_results": (None, 0, 50, 5, -1)[number % 5],
            "max_rejection_rate": (None, 0.0, 1.0, 0.5)[number % 4],
        }
        for number in (1, 2, 3, 4, 5, 6, 7, 8, 20)
    ]
    watermarks = [
        {"phrase": PHRASES[0], "last_submitted_date": "2024-1-4t17:42:31z"},
        {"phrase": PHRASES[1], "last_submitted_date": "yesterday"},
    ]
    shared_records = random_records(30)
    feed_records = [
        maybe_replace(
            maybe_replace(fields, shared_records, 0.2), shared_records[:1], 0.05
        )
        | {
            "record_no": 3 * number,
            "run_no": random_run_no(),
            "fetched_at": random_timestamp(4),
        }
        for number, fields in enumerate(random_records(500))
    ]
    bronze_records = [
        maybe_replace(
            maybe_replace(fields, shared_records, 0.3), shared_records[:1], 0.1
        )
        | {
            "row_no": 2 * number,
            "batch_id": rng.choice([0, 5, 6]),
            "landed_at": random_timestamp(4),
        }
        for number, fields in enumerate(random_records(300))
    ]
    bronze_records += bronze_records[:20] + [
        bronze_records[0] | {"row_no": -1, "batch_id": -2, "id": None}
    ]
    stored_papers = [
        random_record(-400, 400)
        | {"paper_id": str(number), "batch_id": 9, "ingested_at": random_timestamp(9)}
        for number in range(0, 400, 2)
    ]
    large_team = [f"Member {number}" for number in range(150)]
    coauthor_chain = [[f"Link {number}", f"Link {number + 1}"] for number in range(4)]
    for paper, authors in zip(
        stored_papers,
        [
            large_team,
            large_team[5:],
            large_team[::2],
            ["The Hub", "Link 0"],
            *coauthor_chain,
        ],
    ):
        paper["authors"] = authors
    stored_papers[-1] |= {"title": None, "summary": "..."}

    bodies = [make_page_body(random_records(rng.randrange(9))) for _ in range(50)]
    bodies += [bodies[0]] * 3 + [
        bodies[1][:-12],
        None,
        None,
        "",
        "<html><entry/></html>",
        "busy",
    ]
    pages = [
        {
            "page_no": 2 * number,
            "run_no": random_run_no(),
            "fetched_at": random_timestamp(60),
            "body": body,
        }
        for number, body in enumerate(bodies)
    ]
    bodies = [make_file_body(random_records(rng.randrange(7))) for _ in range(40)]
    schema_drift_record = record(
        "5v9", title=12, summary={"a": [1]}, authors="text", Title=None, pages=2.5
    )
    bodies += [
        bodies[0],
        json.dumps(schema_drift_record),
        bodies[1][:-3],
        "",
        "[1]",
        "[]",
    ]
    files = [
        {
            "file_no": 5 * index,
            "file_name": f"{index}.json",
            "landed_at": random_timestamp(60),
            "body": body,
        }
        for index, body in enumerate(bodies)
    ]
    tables = {
        "ingest_runs": runs,
        "stored_marks": watermarks,
        "feed_pages": pages,
        "feed_records": feed_records,
        "bronze_files": files,
        "bronze_records": bronze_records,
        "stored_papers": stored_papers,
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
