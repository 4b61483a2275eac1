"""Tests that chunked processing of long texts bounds memory use without changing results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paperlake.llm import arrays, fingerprints, language, quality, toxicity
from paperlake.llm.anchors import segment_texts
from paperlake.llm.darts import signatures
from paperlake.llm.links import compute_shingles
from paperlake.llm.words import word_hashes
from tests.llm.corpus import make_prose


def anchor_of_each_window(texts):
    segments = segment_texts(arrays.ragged_from_bytes(texts), 6, 3)
    sizes = segments.end - segments.start
    return (
        segments.row.repeat(sizes),
        arrays.concat_ranges(segments.start, sizes),
        segments.anchor.repeat(sizes),
    )


STEPS = {
    "anchors": anchor_of_each_window,
    "fingerprints": fingerprints._digests,
    "language": lambda texts: language._split_letter_blocks(texts, 64),
    "quality": quality._passage_features,
    "signatures": lambda texts: signatures(compute_shingles(texts, 2), 8),
    "toxicity": toxicity._extract_terms,
    "words": word_hashes,
}


@pytest.mark.parametrize("step", STEPS)
@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.none() | st.text("aB é\n.😀", max_size=60), max_size=4),
    st.integers(5, 40),
)
def test_chunking_does_not_change_results(step, texts, chunk_size):
    column = pa.array([*texts, make_prose(0, 150), *texts], pa.string())
    expected = STEPS[step](column)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrays, "_PART_SIZE", chunk_size)
        np.testing.assert_equal(list(STEPS[step](column)), list(expected))


@pytest.mark.parametrize(
    "work, most_times",
    [
        pytest.param(
            lambda texts: segment_texts(arrays.ragged_from_bytes(texts), 200, 100),
            8,
            id="anchors",
        ),
        pytest.param(STEPS["fingerprints"], 5, id="fingerprints"),
        pytest.param(STEPS["language"], 12, id="language"),
        pytest.param(STEPS["quality"], 24, id="quality"),
        pytest.param(STEPS["signatures"], 12, id="signatures"),
        pytest.param(STEPS["toxicity"], 12, id="toxicity"),
    ],
)
def test_peak_memory_is_small_multiple_of_input_size(work, most_times):
    column = pa.array([" ".join(f"w{i * i % 99_991}" for i in range(600_000))])
    tracemalloc.start()
    try:
        work(column)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < most_times * column.nbytes
