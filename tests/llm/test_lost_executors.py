"""Packing and shard assignments must be recomputed deterministically when shuffle output is lost."""

from functools import partial

import pytest

from scrubline.llm.jobs import packing_manifest
from scrubline.llm.sharding import shard_manifest
from tests.llm.corpus import make_documents
from tests.support import collect_sorted_rows
from tests.test_lost_executors import unregister_all_map_outputs


@pytest.mark.parametrize(
    "place",
    [packing_manifest, partial(shard_manifest, dimensions=["source"], shards=2)],
)
def test_tied_and_duplicate_rows_keep_assignments_after_shuffle_loss(
    spark, as_if_large, place
):
    manifest_df = place(
        make_documents(
            spark, [(i // 2, "word " * (i // 50)) for i in range(400)]
        ).repartition(3)
    )
    expected = collect_sorted_rows(manifest_df)
    unregister_all_map_outputs(spark)
    assert collect_sorted_rows(manifest_df) == expected
