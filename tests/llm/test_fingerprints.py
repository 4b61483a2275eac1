"""Tests for quartile fingerprints: parity with a pure-Python reference and similarity scoring."""

import math

from pyspark.sql.functions import lit

from paperlake.llm.fingerprints import (
    MAX_DISTANCE,
    MULTIPLIERS,
    TRIPLETS,
    difference,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows


def plain_fingerprint(text):
    data = bytes(4) + (text or "").encode()
    bucket_counts = [0] * 256
    for i in range(4, len(data)):
        for (near_offset, far_offset), multiplier in zip(
            TRIPLETS, MULTIPLIERS.tolist()
        ):
            triplet = data[i] | data[i - near_offset] << 8 | data[i - far_offset] << 16
            bucket_counts[triplet * multiplier % 2**32 >> 24] += 1
    quartiles = [sorted(bucket_counts)[rank] for rank in (63, 127, 191)]
    ratios = [16 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]]
    codes = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in bucket_counts
    )
    log_length = math.ceil(math.log(len(data) - 3, 1.2))
    return bytes([log_length, *ratios]).hex() + f"{int(codes, 4):0128x}"


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        make_prose(1, 300),
        None,
        "",
        "a",
        "a" * 999,
        make_prose(2, 50, "cc"),
        make_prose(1, 300),
    ]
    texts.append(make_prose(3, 40_000))
    documents = with_conflicting_columns(make_documents_df(spark, texts, partitions=2))
    actual = collect_by_doc_id(documents.withColumn("print", fingerprint("text")))
    assert [actual[n]["print"] for n in range(len(texts))] == [
        *map(plain_fingerprint, texts)
    ]
    assert actual[1]["print"] == "0" * 134


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = make_prose(1, 400)
    replacement = make_prose(2, 400)
    edited_texts = [
        replacement[:size] + text[size:] for size in (0, 20, 500, len(text))
    ]
    documents = make_documents_df(spark, [*edited_texts, make_prose(3, 5, "cc")])
    similarity = fingerprint_similarity(fingerprint("text"), fingerprint(lit(text)))
    scores = [
        row["near"]
        for row in collect_rows(
            documents.withColumn("near", similarity).orderBy("doc_id")
        )
    ]
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] == 1 and scores[1] > 0.9 and scores[-1] == 0


def test_difference_is_symmetric_and_matches_known_values(spark):
    zero_fingerprint = "0" * 134
    expected = {
        zero_fingerprint: 0,
        "000000" + "1b" + "0" * 126: 0 + 1 + 2 + 6,
        "020100" + "0" * 128: 12 + 1,
        "000000" + "f" * 128: MAX_DISTANCE,
        "abcd": None,
        "no fingerprint": None,
        None: None,
    }
    fingerprints = make_df(
        spark, [{"other": other} for other in expected], "other string"
    )
    distance_columns = difference("other", lit(zero_fingerprint)), difference(
        lit(zero_fingerprint), "other"
    )
    actual = fingerprints.select("other", *distance_columns).collect()
    assert {
        other: forward for other, forward, reverse in actual if forward == reverse
    } == expected


def test_handles_empty_input(spark):
    assert make_documents_df(spark, []).select(fingerprint("text")).collect() == []
