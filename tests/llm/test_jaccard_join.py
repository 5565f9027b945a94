from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from dimloom.llm import plans, verification
from dimloom.llm.components import connected_components, find_local_roots
from dimloom.llm.duckdb_sql import SHINGLE_COMPONENTS_SQL
from dimloom.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from dimloom.llm.segments import SizeBands
from dimloom.session import overridden
from tests.llm.support import (
    broadcast_keys,
    corpus_sql,
    make_documents,
    apply_random_edits,
    edge_case_rows,
    prose,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def brute_force(rows, threshold, shingle_size):
    shingle_sets = [shingle_set(row[1], shingle_size) for row in rows]
    min_similarity = Fraction(str(threshold))
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= min_similarity * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees.update([left, right])
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (row[0], len(shingle_sets[i]), component_ids[i], degrees[i])
        for i, row in enumerate(rows)
    )


def make_near_duplicates(seed):
    """Generate small clusters, an edit chain, a large cluster, shared boilerplate, and prefixes at the similarity thresholds."""
    random, texts = Random(seed), []
    for size in (1, 2, 6, 12, 13, 19, 29, 44, 65, 95, 140, 400):
        original = prose(random, size)
        texts += [
            apply_random_edits(random, original, random.randint(0, 1 + size // 25))
            for _ in range(8)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(random, texts[-1], 5))
    cluster_text = prose(random, 90)
    boilerplate = prose(random, 70)
    texts += [
        apply_random_edits(random, cluster_text, random.randint(0, 4))
        for _ in range(90)
    ]
    texts += [
        f"{boilerplate} {prose(random, random.randint(1, 14))}" for _ in range(50)
    ]
    texts += [" ".join(f"w{n}" for n in range(length)) for length in range(5, 46)]
    return [
        *zip(random.sample(range(900), len(texts)), texts, strict=True),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("threshold", "size", "strategy"),
    [(0.9, 3, {}), (0.8, 5, {"crowd": 3, "tile_sets": 7}), (0.8, 2, {"crowd": 0})],
    ids=["defaults", "small tiles and both indexes", "deletions only"],
)
def test_degrees_and_components_match_brute_force(spark, threshold, size, strategy):
    rows = make_near_duplicates(size)
    result_df = find_similar_documents(
        with_conflicting_columns(make_documents(spark, rows)),
        threshold,
        size,
        **strategy,
    )
    assert to_multiset(result_df) == brute_force(rows, threshold, size)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1])
def test_similar_sizes_share_band_with_enough_segments(threshold):
    bands = SizeBands(threshold)
    sizes = np.arange(1, 400)
    candidate_bands = bands.views(sizes)
    primary_bands = bands.home_of(sizes)
    assert (
        bands.steps_needed(candidate_bands.spread(sizes), candidate_bands.values)
        < bands.segments[candidate_bands.values]
    ).all()
    for small, large in zip(
        *np.nonzero(np.triu(bands.similar(sizes[:, None], sizes[:, None] + sizes))),
        strict=True,
    ):
        assert primary_bands[large] in candidate_bands[small]


def test_keeps_one_row_per_cluster_with_broadcast_disabled(spark, as_if_large):
    text = prose(Random(1), 100)
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [(7, text), (3, f"{text} more"), (None, text.upper()), *edge_case_rows()],
        )
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == Counter(
        {(3, f"{text} more"), *[row[:2] for row in edge_case_rows()]}
    )


def test_broadcasts_only_bloom_filter_when_duplicates_exceed_key_limit(spark):
    random = Random(2)
    docs = make_documents(
        spark, list(enumerate([prose(random, 30) for _ in range(20)] * 2))
    )
    with overridden(spark, {"spark.dimloom.maxBroadcastKeys": 10}):
        deduped_df = drop_near_duplicates(docs)
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(20))
    assert broadcast_keys(deduped_df) == {"block"}


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    words = prose(Random(1), 200).split()
    tile_row_counts = []
    original_tiles = verification._tiles
    rows = [
        (n, " ".join([*words[: n % 200], f"own{n}", *words[n % 200 :]]))
        for n in range(600)
    ]
    rows.append((600, " ".join(words[:170])))

    def spy_tiles(*args):
        tile_row_counts.append((tiles := original_tiles(*args)).count())
        return tiles

    monkeypatch.setattr(verification, "_tiles", spy_tiles)
    assert to_multiset(
        find_similar_documents(make_documents(spark, rows), tile_sets=10)
    ) == brute_force(rows, 0.8, 5)
    assert tile_row_counts[0] < 6 * len(rows)


def test_empty_table(spark):
    assert find_similar_documents(make_documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = Random(1).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *[(99, leaf) for leaf in range(50, 99)],
        (45, 45),
    ]
    expected = {node: 0 for node in range(1, 40)} | {
        node: 50 for node in range(51, 100)
    }
    assert (
        dict(
            connected_components(make_df(spark, "a bigint, b bigint", edges)).collect()
        )
        == expected
    )
    assert find_local_roots(100, *np.array(edges).T).tolist() == [
        expected.get(node, node) for node in range(100)
    ]


def test_report_matches_reference_sql(spark, corpus_dir):
    assert to_multiset(plans.near_duplicate_groups(spark, corpus_dir)) == to_multiset(
        corpus_sql(corpus_dir, SHINGLE_COMPONENTS_SQL)
    )
