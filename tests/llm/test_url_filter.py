from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimloom.config import MAX_BROADCAST_BYTES
from dimloom.llm.bloom import BlockedBloom
from dimloom.llm.url_filter import RULES_SCHEMA, UrlFilter
from dimloom.session import overridden
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, make_df, physical_plan

# All sites, and the user name and password in one URL, are made up for the test.
RULES = [
    ("test", "/", "allow"),
    ("Shop.test", "/en", "block"),
    ("www.shop.test", "/en/", "allow"),
    ("tie.example", None, "allow"),
    ("tie.example", None, "block"),
    (None, "/", "block"),
    ("example", "/", None),
]
LISTED = [
    "https://www.bad.example/a/b/?y=2&x=1",
    "http://other.test/listed",
    None,
    "no host",
]
VERDICTS = {
    "http://SHOP.test/english?q=/": ("shop.test", "/english", "shop.test/en", "block"),
    "http://a.www.shop.test/en/#x": (
        "a.www.shop.test",
        "/en/",
        "www.shop.test/en/",
        "allow",
    ),
    "http://myshop.test/en/": ("myshop.test", "/en/", "test/", "allow"),
    "http://shop.test/EN/": ("shop.test", "/EN/", "test/", "allow"),
    "http://shop.test?/en/": ("shop.test", "", None, "allow"),
    "x://tie.example": ("tie.example", "", "tie.example", "block"),
    "http://other.test/listed": ("other.test", "/listed", "test/", "allow"),
    "http://u:p@BAD.example:80/a//b?x=1&utm_source=z&y=2#top": (
        "u:p@bad.example:80",
        "/a//b",
        None,
        "block",
    ),
    "http://bad.example/a/b?x=1": ("bad.example", "/a/b", None, "allow"),
    "http://É.example/go/http://shop.test/en/": (
        "É.example",
        "/go/http://shop.test/en/",
        None,
        "allow",
    ),
    f"http://{'a.' * 5000}test/{'b/' * 5000}": (
        f"{'a.' * 5000}test",
        f"/{'b/' * 5000}",
        "test/",
        "allow",
    ),
    "shop.test/en/": ("", "", None, "allow"),
    "no host": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_urls(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


@pytest.mark.parametrize("large", [False, True])
def test_returns_expected_verdicts(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    url_filter = UrlFilter(
        make_df(spark, RULES_SCHEMA, RULES), make_urls(spark, LISTED * 2)
    )
    pages = with_conflicting_columns(make_urls(spark, [*VERDICTS] * 2))
    verdicts_df = url_filter.judge(pages).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert to_multiset(verdicts_df) == Counter(
        {(url, *verdict): 2 for url, verdict in VERDICTS.items()}
    )
    plan = physical_plan(url_filter.matches(pages))
    assert "Python" not in plan and ("ShuffledHashJoin" in plan) == large


def test_large_blocklist_does_not_cause_skew_on_broad_rule(spark):
    url = F.format_string(
        "http://a.%s/%d", F.when(F.col("id") < 1000, "example").otherwise("test"), "id"
    )
    pages = spark.range(3000).select("id", url.alias("url"))
    with overridden(
        spark,
        {MAX_BROADCAST_BYTES.key: 2000, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        url_filter = UrlFilter(
            make_df(spark, RULES_SCHEMA, RULES), pages.where("id < 500")
        )
        plan = physical_plan(url_filter.matches(pages))
        verdicts = to_multiset(url_filter.judge(pages).select("rule", "verdict"))
    assert verdicts == {
        ("test/", "allow"): 2000,
        (None, "block"): 500,
        (None, "allow"): 500,
    }
    rule_plan, blocklist_plan = plan.split("ShuffledHashJoin")
    assert (
        "explode" in rule_plan
        and "hashpartitioning(key" not in rule_plan
        and "explode" not in blocklist_plan
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(50_000).select("id", F.col("id").cast("string").alias("key"))
    hits = BlockedBloom(keys.where("id < 5000"), 5000, max_blocks=1000).possible_hits(
        keys
    )
    true_positives, false_positives = hits.agg(
        F.count_if(F.col("id") < 5000), F.count_if(F.col("id") >= 5000)
    ).first()
    assert true_positives == 5000 and false_positives < 150


def test_join_removes_false_positives_from_saturated_bloom_filter(spark):
    pages = spark.range(4000).select(
        "id", F.format_string("http://a.example/%d", "id").alias("url")
    )
    url_filter = UrlFilter(
        make_df(spark, RULES_SCHEMA, []), pages.where("id < 2000"), max_blocks=1
    )
    assert sorted(
        row.id for row in url_filter.judge(pages).where("verdict = 'block'").collect()
    ) == list(range(2000))


def test_handles_empty_rules_and_empty_input(spark):
    url_filter = UrlFilter(make_df(spark, RULES_SCHEMA, []))
    assert (
        url_filter.judge(make_urls(spark, ["http://a.example/"])).first().verdict
        == "allow"
    )
    assert url_filter.judge(make_urls(spark, [])).collect() == []
