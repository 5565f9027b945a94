from itertools import count
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimloom.llm.arrays import Ragged, assign_buckets, mix64
from dimloom.llm.fingerprints import (
    MinHash,
    _bin_minima,
    _probe_order,
    to_hex,
    estimate_jaccard,
    with_fingerprints,
)
from tests.llm.support import (
    make_documents,
    apply_random_edits,
    edge_case_rows,
    prose,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import make_df


@pytest.mark.parametrize(
    "scheme", [MinHash(), MinHash(bins=512, bits=1, shingle_words=3)]
)
def test_jaccard_estimate_is_unbiased(spark, scheme):
    random = Random(1)
    texts = [prose(random, size) for size in (1, 8, 30, 200, 2000) for _ in range(30)]
    pairs = [
        (
            text,
            apply_random_edits(random, text, random.randint(0, 2 + len(text) // 60))
            or "x",
        )
        for text in texts
    ]
    left_df = with_fingerprints(
        make_df(spark, "text string, other string", pairs), scheme, "one"
    )
    pairs_df = with_fingerprints(
        left_df.withColumn("text", F.col("other")), scheme, "two"
    )
    estimates = np.array(
        pairs_df.select(estimate_jaccard(F.col("one"), F.col("two"), scheme)).collect()
    ).ravel()
    shingle_sets = [
        [shingle_set(text, scheme.shingle_words) for text in pair] for pair in pairs
    ]
    errors = estimates - [len(a & b) / len(a | b) for a, b in shingle_sets]
    max_stddev = 0.5 / scheme.bins**0.5 / (1 - 0.5**scheme.bits)
    assert (
        abs(errors.mean()) < 0.01
        and errors.std() < max_stddev
        and np.abs(errors).max() < 5 * max_stddev
    )


def test_densification_matches_per_bin_probing():
    bins, hashes = 16, mix64(np.arange(5))
    min_by_bin = {}
    for bin_id, value in zip(assign_buckets(hashes, bins), hashes, strict=True):
        min_by_bin[bin_id] = min(value, min_by_bin.get(bin_id, value))

    def probe_bin(bin_id):
        candidates = (
            (
                assign_buckets(mix64(np.array([n * bins + bin_id])), bins)[0]
                if n
                else bin_id
            )
            for n in count()
        )
        return next(
            min_by_bin[candidate] for candidate in candidates if candidate in min_by_bin
        )

    actual = _bin_minima(Ragged(hashes, np.array([0, 5])), _probe_order(bins))
    assert actual[0].tolist() == [probe_bin(bin_id) for bin_id in range(bins)]


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents(
            spark, [*edge_case_rows(), (1, "Same  WORDS"), (2, "same\nwords")]
        )
    )
    rows = (
        with_fingerprints(docs).select("doc_id", to_hex(F.col("fingerprint"))).collect()
    )
    fingerprints = dict(rows)
    assert len(rows) == len(edge_case_rows()) + 2 and {
        len(value) for _, value in rows
    } == {256}
    assert (
        fingerprints[901]
        == fingerprints[902]
        == fingerprints[903]
        != fingerprints[1]
        == fingerprints[2]
    )
    assert with_fingerprints(make_documents(spark, [])).collect() == []


def test_fingerprint_size_must_be_multiple_of_64_bits():
    with pytest.raises(ValueError, match="whole 64-bit words"):
        MinHash(bins=100, bits=1)
