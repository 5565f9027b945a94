import pytest
from pyspark.sql import functions as F

from dimloom.llm import bloom
from dimloom.llm.frames import row_key
from dimloom.workspace import materialize
from tests.llm.support import make_documents, with_conflicting_columns
from tests.support import to_multiset, physical_plan


@pytest.mark.parametrize("max_blocks", [bloom.MAX_BLOCKS, 1])
def test_bloom_join_is_exact_even_with_saturated_filter(
    spark, as_if_large, monkeypatch, max_blocks
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    docs = make_documents(
        spark, [(key, f"text {key}") for key in [*range(6000), 3, None]]
    )
    keyed_df = docs.select(row_key().alias("key"), "doc_id")
    keys_df = materialize(
        keyed_df.where(F.coalesce("doc_id", F.lit(0)) % 3 == 0)
        .select("key")
        .distinct(),
        "keys",
    )
    joined_df = bloom.bloom_join(keyed_df, keys_df)
    assert to_multiset(joined_df.select("doc_id")) == {
        (key,): 1 + (key == 3) for key in [*range(0, 6000, 3), None]
    }
    shuffle_input = (
        physical_plan(joined_df)
        .partition("Exchange hashpartitioning")[2]
        .splitlines()[1]
    )
    assert "BroadcastHashJoin" in shuffle_input and "LeftSemi" in shuffle_input


@pytest.mark.parametrize("max_blocks", [bloom.MAX_BLOCKS, 1])
def test_anti_join_is_exact_even_with_saturated_filter(
    spark, as_if_large, monkeypatch, max_blocks
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    docs = with_conflicting_columns(
        make_documents(
            spark, [(key, f"text {key}") for key in [*range(6000), 3, 4, None]]
        )
    )
    keys_df = materialize(
        docs.where(F.coalesce("doc_id", F.lit(0)) % 3 == 0).select("doc_id"), "keys"
    )
    filtered_df = bloom.without(docs, F.col("doc_id"), keys_df)
    assert filtered_df.dtypes == docs.dtypes
    assert to_multiset(filtered_df.select("doc_id")) == {
        (None,): 1,
        **{(key,): 1 + (key == 4) for key in range(6000) if key % 3},
    }
