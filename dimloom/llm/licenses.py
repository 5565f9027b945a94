"""Licence detection using the Dice coefficient over word bigrams, implemented with DataFrame operations only.

A licence may be an entire file or one sentence in a long page, so the full text and each paragraph, line and
sentence are treated as *passages* and matched against the templates through an inverted bigram index. To detect
a multi-paragraph licence embedded in other text, the passages that overlap its template are also merged into
an additional passage.

For bigram sets of sizes a and b, Dice is 2 * shared / (a + b). It can reach a threshold t only if the smaller set
is at least t / (2 - t) times the size of the larger. This size filter prunes templates before overlaps are counted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.evaluation import evaluate_once
from dimloom.llm.frames import literal_table, row_key
from dimloom.llm.license_texts import TEMPLATES, load_full_texts
from dimloom.workspace import broadcast_if_small, materialize

_EPSILON = 1e-9
_COPYRIGHT_PATTERN = r"copyright +(?:\(c\)|©|\d{4})[^\n.]*"
# Matches all punctuation and symbols except sentence-ending periods.
_PUNCTUATION_PATTERN = r"[^a-z \n.\p{L}\p{N}]+|\.(?! )"
_MULTI_PARAGRAPH_PATTERN = r"\S *\n *\n\s*\S"
# Size of the template bigram bitmap in 64-bit words. Hash collisions only make pruning less effective.
_BITMAP_WORDS = 4096


def builtin_templates(spark: SparkSession) -> DataFrame:
    """Return the full texts, headers and notices of common licences, with `license` and `text` columns."""
    return literal_table(
        spark, [*TEMPLATES, *load_full_texts()], "license string, text string"
    )


def read_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Read one template per text file in `folder`, using the file name as the licence name."""
    license_name = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    return spark.read.text(folder, wholetext=True).select(
        license_name.alias("license"), F.col("value").alias("text")
    )


def _normalise_text(text: Column) -> Column:
    """Lowercase the text, standardise the spelling of "license", and strip copyright notices and punctuation.

    Line breaks and sentence-ending periods are preserved.
    """
    normalised = F.replace(
        F.lower(text.cast("string")), F.lit("licenc"), F.lit("licens")
    )
    return F.regexp_replace(
        F.regexp_replace(normalised, _COPYRIGHT_PATTERN, ""), _PUNCTUATION_PATTERN, " "
    )


def _split_words() -> Column:
    single_line = F.replace(
        F.replace("passage", F.lit("\n"), F.lit(" ")), F.lit("."), F.lit("")
    )
    return F.array_remove(F.split(single_line, " "), "")


def _with_bigrams(passages: DataFrame) -> DataFrame:
    """Replace the normalised `passage` with `bigrams`, the hashes of its distinct word bigrams."""
    tokenized = evaluate_once(passages, "words", _split_words()).where(
        F.size("words") > 1
    )
    next_words = F.slice("words", 2, F.size("words") - 1)
    bigram_hashes = F.transform(
        next_words, lambda word, i: F.xxhash64(F.col("words")[i], word)
    )
    return evaluate_once(tokenized, "bigrams", F.array_distinct(bigram_hashes)).drop(
        "passage", "words"
    )


def _build_template_sets(templates: DataFrame) -> DataFrame:
    """Return `license`, `wording`, `bigrams`, `template_size` and `long` (multi-paragraph) for each `template`."""
    distinct_templates = (
        templates.select("license", _normalise_text(F.col("text")).alias("passage"))
        .dropna()
        .distinct()
    )
    annotated_templates = distinct_templates.select(
        "*",
        F.xxhash64("license", "passage").alias("template"),
        F.array_join(_split_words(), " ").alias("wording"),
        F.col("passage").rlike(_MULTI_PARAGRAPH_PATTERN).alias("long"),
    )
    return _with_bigrams(annotated_templates).withColumn(
        "template_size", F.size("bigrams")
    )


def _split_passages(docs: DataFrame) -> DataFrame:
    normalised_docs = evaluate_once(
        docs.select(row_key().alias("key"), "text"),
        "normal",
        _normalise_text(F.col("text")),
    )
    sentences = F.split(F.replace("normal", F.lit("."), F.lit("\n")), "\n")
    passages = F.concat(
        F.array("normal"),
        F.split("normal", r"\n *\n"),
        F.split("normal", "\n"),
        sentences,
    )
    return normalised_docs.select(
        "key", F.explode(F.array_distinct(passages)).alias("passage")
    )


def _min_size_ratio(threshold: float) -> float:
    return threshold / (2 - threshold) - _EPSILON


def _find_candidates(docs: DataFrame, index: DataFrame, threshold: float) -> DataFrame:
    """Prefilter passages to those that share enough bigrams with the union of all templates to match one."""

    def word_index(bigram: Column) -> Column:
        return F.shiftright(bigram, 6).bitwiseAND(_BITMAP_WORDS - 1).cast("int")

    def bit_index(bigram: Column) -> Column:
        return bigram.bitwiseAND(63).cast("int")

    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_index(F.col("bigram"))
    )
    bitmap_words = dict(
        index.groupBy(word_index(F.col("bigram"))).agg(F.bit_or(mask)).collect()
    )
    bitmap_csv = ",".join(str(bitmap_words.get(i, 0)) for i in range(_BITMAP_WORDS))
    bitmap = F.split(F.lit(bitmap_csv), ",").cast("array<bigint>")
    bitmap_hits = F.filter(
        "bigrams",
        lambda bigram: F.getbit(bitmap[word_index(bigram)], bit_index(bigram)) == 1,
    )
    return _with_bigrams(_split_passages(docs)).where(
        F.size(bitmap_hits) >= F.size("bigrams") * _min_size_ratio(threshold)
    )


def _hits(bigram_sets: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per `bigram` shared by a `passage` and a template, with the passage's `size`."""
    bigrams = bigram_sets.select(
        "passage", F.size("bigrams").alias("size"), F.explode("bigrams").alias("bigram")
    )
    return bigrams.join(broadcast_if_small(index), "bigram")


def _deduplicate_passages(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the passages with a `passage` hash, and their distinct bigram sets so duplicates are compared once."""
    hashed_passages = passages.withColumn("passage", F.xxhash64("bigrams"))
    return hashed_passages, hashed_passages.select("passage", "bigrams").distinct()


def _merge_passages_by_template(
    passages: DataFrame, index: DataFrame, threshold: float
) -> DataFrame:
    """For each document and multi-paragraph template, union the passages mostly contained in that template."""
    passages, bigram_sets = _deduplicate_passages(passages)
    overlaps = (
        _hits(bigram_sets, index)
        .where(F.col("long"))
        .groupBy("passage", "size", "template")
        .count()
    )
    overlaps = overlaps.where(F.col("count") >= F.col("size") * (threshold - _EPSILON))
    bigrams = passages.join(overlaps, "passage").select(
        "key", "template", F.explode("bigrams").alias("bigram")
    )
    merged_passages = bigrams.groupBy("key", "template").agg(
        F.sort_array(F.collect_set("bigram")).alias("bigrams")
    )
    return merged_passages.drop("template")


def _find_best_templates(
    passages: DataFrame, index: DataFrame, threshold: float
) -> DataFrame:
    """Find each passage's best `template`, then aggregate `dice` and `shared` bigrams by document and template."""
    passages, bigram_sets = _deduplicate_passages(passages)
    size = F.col("size")
    template_size = F.col("template_size")
    best_matches = (
        _hits(bigram_sets, index)
        .where(
            F.least(size, template_size)
            >= F.greatest(size, template_size) * _min_size_ratio(threshold)
        )
        .groupBy("passage", "size", "template", "license", "template_size")
        .agg(F.collect_set("bigram").alias("shared"))
        .withColumn("dice", 2 * F.size("shared") / (size + template_size))
        .where(F.col("dice") >= threshold - _EPSILON)
        .groupBy("passage")
        .agg(F.min(_match_sort_key("template", "shared")).alias("best"))
        .select("passage", "best.template", "best.dice", "best.shared")
    )
    shared_bigrams = F.array_distinct(F.flatten(F.collect_set("shared"))).alias(
        "shared"
    )
    return (
        passages.join(best_matches, "passage")
        .groupBy("key", "template")
        .agg(F.max("dice").alias("dice"), shared_bigrams)
    )


def _match_sort_key(*extra_cols: str) -> Column:
    """Build a struct that sorts the best match first in ascending order."""
    return F.struct(
        (-F.col("dice")).alias("rank"),
        (-F.col("template_size")).alias("tie"),
        "license",
        "dice",
        *extra_cols,
    )


def _is_submatch(match: Column, other: Column) -> Column:
    """Check whether `match` is subsumed by a longer licence match, e.g. BSD-2-Clause by BSD-3-Clause."""
    is_subset = match["long"] & (
        F.size(F.array_except(match["shared"], other["shared"])) == 0
    )
    other_is_longer = other["long"] & (
        F.size(other["shared"]) > F.size(match["shared"])
    )
    return (
        other_is_longer
        & (match["license"] != other["license"])
        & (is_subset | other["wording"].contains(match["wording"]))
    )


def _match_licenses(
    docs: DataFrame, templates: DataFrame, threshold: float
) -> DataFrame:
    """Return the `best` match and all matched `licenses` for each document with at least one match."""
    template_sets = materialize(_build_template_sets(templates), "license_templates")
    index = template_sets.select(
        "template",
        "license",
        "template_size",
        "long",
        F.explode("bigrams").alias("bigram"),
    )
    index = materialize(index, "license_index")
    passages = materialize(_find_candidates(docs, index, threshold), "license_passages")
    passages = passages.unionByName(
        materialize(
            _merge_passages_by_template(passages, index, threshold), "gathered_passages"
        )
    )
    matches = _find_best_templates(passages, index, threshold).join(
        broadcast_if_small(template_sets), "template"
    )
    matches = matches.groupBy("key").agg(
        F.collect_list(_match_sort_key("long", "wording", "shared")).alias("matches")
    )
    maximal_matches = F.filter(
        "matches",
        lambda match: ~F.exists("matches", lambda other: _is_submatch(match, other)),
    )
    return evaluate_once(matches, "own", maximal_matches).select(
        "key",
        F.array_min("own").dropFields("wording", "shared").alias("best"),
        F.sort_array(F.array_distinct("own.license")).alias("licenses"),
    )


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, the best `license`, its `dice` score and all matched `licenses` (sorted) for each input row.

    Each passage matches only its best template, with ties broken by longest template, then by licence name.
    Matches subsumed by a longer, multi-paragraph licence in the same document are discarded. If nothing matches,
    e.g. for null texts or texts with fewer than two words, `license` and `dice` are null and `licenses` is empty.

    `templates` must have `license` and `text` columns and may contain multiple rows per licence. Template rows
    with a null in either column are ignored.
    """
    if not 0.01 <= threshold <= 1:
        raise ValueError(f"the threshold must lie between 0.01 and 1, not {threshold}")
    templates = builtin_templates(docs.sparkSession) if templates is None else templates
    matches = _match_licenses(docs, templates, threshold)
    joined = docs.select(row_key().alias("key")).join(
        broadcast_if_small(materialize(matches, "licenses")), "key", "left"
    )
    licenses = F.coalesce("licenses", F.array().cast("array<string>"))
    return joined.select(
        "key.doc_id", "best.license", "best.dice", licenses.alias("licenses")
    )
