from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimloom.llm import plans
from dimloom.llm.mixing import Mixture, permute_index, write_shards
from dimloom.session import overridden
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, physical_plan

WEIGHTS = {"web": 1, "books": 2, None: 3}
BLOCK = 8


@pytest.fixture(scope="module")
def rows():
    """Return documents of unique "doc_id:position" words. Word totals by source: web 4,000, books 1,501, null 99, spam 400."""
    random, records = Random(1), []
    for source, remaining in (
        ("web", 4000),
        ("books", 1501),
        (None, 99),
        ("spam", 400),
    ):
        while remaining:
            size = min(remaining, random.randint(0, 70))
            records.append(
                (
                    len(records),
                    "\n".join(f"{len(records)}:{pos}" for pos in range(size)),
                    None,
                    source,
                )
            )
            remaining -= size
    return records


@pytest.fixture(scope="module")
def mixture(spark, rows):
    return Mixture(
        make_documents(spark, rows), WEIGHTS, block_words=BLOCK, shard_blocks=50
    )


def test_redistributes_excess_quota_from_capped_source(mixture):
    usage = mixture.usage()
    assert "Python" not in physical_plan(usage)
    targets = {None: 297, "web": 1901, "books": 3802, "spam": 0}
    for row in (
        usage.groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    ):
        assert (
            row.target == pytest.approx(targets[row.source])
            and abs(row.taken - row.target) <= BLOCK / 2
        )


def test_shards_contain_full_blocks_sampled_without_replacement_per_epoch(
    spark, rows, mixture, tmp_path
):
    write_shards(mixture.pieces(), f"{tmp_path}/mix")
    blocks = spark.read.parquet(f"{tmp_path}/mix").collect()
    partial_block_counts = Counter(
        block.source for block in blocks if len(block.text.split()) != BLOCK
    )
    assert partial_block_counts == {"books": 2, None: 3} and len(
        {(block.shard, block.slot) for block in blocks}
    ) == len(blocks)
    word_counts = Counter(word for block in blocks for word in block.text.split())
    for source, expected_counts in {
        "web": {0, 1},
        "books": {2, 3},
        None: {3},
        "spam": {0},
    }.items():
        assert {
            word_counts[word]
            for row in rows
            if row[3] == source
            for word in row[1].split()
        } == expected_counts
    sampled_counts = dict(mixture.usage().select("doc_id", "taken").collect())
    assert sampled_counts == {
        row[0]: sum(word_counts[word] for word in row[1].split()) for row in rows
    }
    web_block_counts = np.array(
        [
            sum(b.shard == shard and b.source == "web" for b in blocks)
            for shard in range(10)
        ]
    )
    assert (
        abs(web_block_counts.mean() - 50 * 1901 / 6000) < 3.5
        and 1.5 < web_block_counts.std() < 6
    ), "as a multinomial would scatter"


def test_mixture_is_independent_of_partitioning(spark, rows, mixture, as_if_large):
    with overridden(spark, {"spark.sql.shuffle.partitions": 9}):
        repartitioned = Mixture(
            make_documents(spark, rows[::-1]).repartition(5),
            WEIGHTS,
            block_words=BLOCK,
            shard_blocks=50,
        )
        assert to_multiset(repartitioned.pieces()) == to_multiset(mixture.pieces())


def test_each_source_fills_quota_with_distinct_blocks_across_shards(spark, rows):
    mixture = Mixture(
        make_documents(spark, rows), WEIGHTS, block_words=2, shard_blocks=3
    )
    slots = to_multiset(mixture.slots().select("source", "epoch", "block"))
    quotas = dict(mixture.sources.select("source", "quota").collect())
    assert set(slots.values()) == {1} and Counter(
        source for source, *_ in slots
    ) == Counter(quotas)


def test_permutations_are_bijective_and_key_dependent(spark):
    indices_df = spark.range(1, 40).select(
        F.col("id").alias("size"), F.explode(F.sequence(F.lit(0), F.col("id") - 1))
    )
    permuted = indices_df.select(
        "size",
        *[permute_index(F.col("col"), F.col("size"), F.lit(key)) for key in (1, 2)],
    ).collect()
    assert sorted(row[:2] for row in permuted) == [
        (size, i) for size in range(1, 40) for i in range(size)
    ]
    assert np.mean([row[1] == row[2] for row in permuted]) < 0.15


def test_edge_case_rows(spark):
    mixture = Mixture(
        with_conflicting_columns(make_documents(spark, edge_case_rows())),
        plans.cycling_weights(),
    )
    usage = mixture.usage().collect()
    assert Counter(row[:2] for row in usage) == Counter(
        (row[0], len(words(row[1]))) for row in edge_case_rows()
    )
    assert all(row.taken == 3 * row.size for row in usage if row.source is not None)
    assert sum(len(words(row.text)) for row in mixture.pieces().collect()) == sum(
        row.taken for row in usage
    )


def test_heavily_duplicated_row_contributes_words_once_per_copy(spark, as_if_large):
    rows = [(doc_id, f"{doc_id}:a {doc_id}:b", None, "web") for doc_id in range(200)]
    rows += [(7, "said very often", None, "web")] * 100 + [
        (None, "without an id", None, "web")
    ] * 2
    pieces = (
        Mixture(make_documents(spark, rows), {"web": 1}, block_words=BLOCK)
        .pieces()
        .collect()
    )
    sampled_counts = Counter(
        (piece.doc_id, word) for piece in pieces for word in piece.text.split()
    )
    assert sampled_counts == Counter(
        (row[0], word) for row in rows for word in row[1].split()
    )


def test_empty_table(spark):
    mixture = Mixture(make_documents(spark, []), {})
    assert mixture.usage().collect() == mixture.pieces().collect() == []
