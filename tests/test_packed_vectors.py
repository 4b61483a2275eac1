"""Tests for the related-papers search on inputs large enough to shuffle packed vectors."""

from unittest.mock import patch

import pytest

from paperlake.models import related
from paperlake.sources.capture import stored_papers
from tests.support import make_papers_df, collect_rows, settings
from tests.test_models import check_similarity_ratio


@pytest.mark.parametrize("many", ["15", "150"])
def test_packed_vectors_give_exact_similarities_without_shuffling_weights(
    spark, sample, many
):
    with (
        settings(spark, {"spark.paperlake.hotKeyRows": many}),
        patch.object(related, "map_chunks", wraps=related.map_chunks) as map_chunks_spy,
    ):
        result_df = related.find_related_papers(
            stored_papers(spark, sample.folder), quality=0.95, stretch=16
        )
    assert (
        check_similarity_ratio(sample.table("stored_papers"), collect_rows(result_df))
        >= 0.95
    )
    pass_inputs = [
        call.args[0]
        for call in map_chunks_spy.call_args_list
        if "key" in call.args[0].columns
    ]
    assert not any("weights" in df.columns for df in pass_inputs)
    assert len(pass_inputs) > 1 and all("floor" in df.columns for df in pass_inputs[1:])


def test_large_input_without_text_has_no_related_papers(spark, strained):
    assert related.find_related_papers(
        make_papers_df(spark, [{"title": None, "summary": ""}] * 20)
    ).isEmpty()
