"""Synthetic text generators and reference implementations for testing the corpus operators."""

import re
from random import Random

import duckdb
from pyspark.sql import functions as F

from tests.support import make_df, physical_plan

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = [
    "score",
    "KEY",
    "size",
    "leaks",
    "rule",
    "host",
    "row",
    "views",
    "block",
    "fingerprint",
    "n_tokens",
    "a.b",
]
_SYLLABLES = {
    "aa": "th er on an re he in ed nd ha".split(),
    "bb": "ción ñ os ar ue ll ez do mi ga".split(),
    "cc": "sch ung ö ein ber keit pf zu ge ach".split(),
    "dd": "ко на ст ов пр ли ен ть ра во".split(),
    "ee": "eau è oi que ment ç ier ou aux vi".split(),
    "ff": "ka ri mo tsu no shi ya wa ku pe".split(),
}
LANGUAGES = list(_SYLLABLES)


def prose(random, count, lang="aa"):
    return " ".join(
        "".join(random.choices(_SYLLABLES[lang], k=random.randint(1, 4)))
        for _ in range(count)
    )


def apply_random_edits(random, text, num_edits):
    """Return the text with words randomly replaced, inserted or deleted."""
    tokens = text.split()
    for _ in range(num_edits):
        pos = random.randrange(len(tokens) + 1)
        tokens[pos : pos + random.randint(0, 1)] = prose(
            random, random.randint(0, 1)
        ).split()
    return " ".join(tokens)


def words(text):
    return [
        word.decode()
        for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    ]


def shingle_set(text, size):
    tokens = words(text)
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def edge_case_rows():
    """Return rows covering nulls in every column, texts without words, a multi-chunk text, and duplicate rows and IDs."""
    random = Random(99)
    duplicate_row = (906, prose(random, 30), "aa", "web")
    return [
        (901, None, "aa", "web"),
        (902, "", None, None),
        (903, " \t\n\r ", "aa", ""),
        (904, "12 34 !!", None, "web"),
        (905, prose(random, 120_000), "aa", None),
        duplicate_row,
        duplicate_row,
        (906, prose(random, 25), "aa", "web"),
        (None, prose(random, 20), "aa", "web"),
        (None, None, None, None),
        (-(2**63), "One\x00 \u00a0wörd😀 ÉÉ", None, "books"),
    ]


def make_documents(spark, rows):
    """Build a three-partition DataFrame from (doc_id, text) tuples with optional lang and source."""
    return make_df(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in rows]
    ).repartition(3, "doc_id")


def with_conflicting_columns(df):
    return df.select(
        "*",
        *[
            F.create_map(F.lit("k"), F.lit(1)).alias(name)
            for name in CONFLICTING_COLUMNS
        ],
    )


def broadcast_keys(df):
    """Return the name of the first right-side join key of each broadcast hash join in the physical plan."""
    return set(re.findall(r"BroadcastHashJoin \[.*?\], \[(\w+)", physical_plan(df)))


def corpus_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
