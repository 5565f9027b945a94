"""Detect benchmark test items in training documents.

Spark builds a BM25 index of the items, which is queried with every passage of every document. Each candidate
that meets the score threshold is then verified by measuring the verbatim overlap of its question and answer
with the document. Case and punctuation are ignored throughout.

The index is sent to the executors, so the documents are never shuffled. A large index is split into shards of
bounded size that share global BM25 statistics, and the documents are scanned once per shard.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.files import unique_name
from dimloom.llm.arrays import Ragged
from dimloom.llm.batches import annotate, filter_by_text
from dimloom.llm.bm25 import BlockMaxIndex, impacts
from dimloom.llm.frames import index_range, row_key
from dimloom.llm.words import ngrams, tokenize_alphanumeric
from dimloom.workspace import broadcast_if_small, materialize

_LEAKS_TYPE = "array<struct<item_id: bigint, bm25: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class LeakRules:
    """Leak detection settings.

    Attributes:
        entry_words: items are indexed in chunks of this length, with 50% overlap. Document passages are twice
            as long and use this as their stride, so any copied chunk is fully contained in one passage.
        min_bm25: fraction of a chunk's BM25 weight that a passage must match for the item to be verified.
        ngram_words: an item's word is matched if it is in an n-gram of this length that the document also contains.
        min_overlap: an item has leaked if this fraction of its words, question and answer combined, is matched.
        min_question_overlap: an item has also leaked if this fraction of its question alone is matched.
        min_words: matches with fewer words are treated as coincidental, unless they cover the whole item.
        min_excerpt_words: this many matched words within one chunk length are a leak, regardless of item length.
    """

    entry_words: int = 64
    min_bm25: float = 0.45
    ngram_words: int = 4
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8
    min_words: int = 8
    min_excerpt_words: int = 50


def split_last_sentence(items: DataFrame) -> DataFrame:
    """Split `text` into `question` and `answer`. The answer is the last sentence, or null if there is only one."""
    question = F.regexp_extract("text", r"(?s)^(.*[.?!:\n])\s+\S", 1)
    answer = F.when(question != "", F.substr("text", F.length(question) + 1))
    question_or_text = F.coalesce(F.nullif(question, F.lit("")), "text")
    return items.select(
        "item_id", question_or_text.alias("question"), answer.alias("answer")
    )


@dataclass(frozen=True)
class _IndexShard:
    """A shard of benchmark items, with their IDs, words, question lengths, index and entry-to-item mapping."""

    rules: LeakRules
    item_ids: list[int | None]
    words: Ragged
    question_sizes: np.ndarray
    index: BlockMaxIndex
    entry_items: np.ndarray

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        words = tokenize_alphanumeric(texts)
        leaks_by_doc = [[] for _ in range(len(texts))]
        for doc_idx, scores in self._retrieve(words).items():
            ngrams_by_size = {}
            for item_idx, score in scores.items():
                ngram_size = min(self.rules.ngram_words, len(self.words[item_idx]))
                if ngram_size not in ngrams_by_size:
                    ngrams_by_size[ngram_size] = set(
                        ngrams(words[doc_idx], ngram_size).tolist()
                    )
                if overlaps := self._verify(
                    item_idx, ngram_size, ngrams_by_size[ngram_size]
                ):
                    leaks_by_doc[doc_idx].append(
                        (self.item_ids[item_idx], round(score, 6), *overlaps)
                    )
        return leaks_by_doc

    def _retrieve(self, words: Ragged) -> dict[int, dict[int, float]]:
        """Return each document's candidate items with their best score across its passages."""
        stride = self.rules.entry_words
        passage_indices = Ragged.ranges(0, np.maximum(-(-words.sizes // stride) - 1, 1))
        doc_indices = passage_indices.rows()
        starts = words.offsets[doc_indices] + passage_indices.values * stride
        passages = Ragged.ranges(
            starts, np.minimum(words.offsets[doc_indices + 1] - starts, 2 * stride)
        )
        queries = Ragged(words.values[passages.values], passages.offsets)
        best_scores = defaultdict(dict)
        for passage, entry, score in self.index.search(queries):
            scores = best_scores[doc_indices[passage]]
            item_idx = self.entry_items[entry]
            scores[item_idx] = max(score, scores.get(item_idx, 0))
        return best_scores

    def _verify(
        self, item_idx: int, ngram_size: int, doc_ngrams: set[int]
    ) -> tuple[float | None, float | None] | None:
        """Return the question and answer overlap ratios if the item has leaked, otherwise None."""
        ngram_matches = [
            ngram in doc_ngrams
            for ngram in ngrams(self.words[item_idx], ngram_size).tolist()
        ]
        is_matched = np.convolve(ngram_matches, np.ones(ngram_size)) > 0
        rules = self.rules
        parts = np.split(is_matched, [self.question_sizes[item_idx]])
        question_overlap, answer_overlap = (
            part.mean() if len(part) else None for part in parts
        )
        is_leak = (
            is_matched.mean() >= rules.min_overlap
            or (question_overlap or 0) >= rules.min_question_overlap
        )
        window = np.ones(max(rules.entry_words, rules.min_excerpt_words))
        is_leak = (
            is_leak or np.convolve(is_matched, window).max() >= rules.min_excerpt_words
        )
        return (
            (question_overlap, answer_overlap)
            if is_leak and is_matched.sum() >= min(rules.min_words, len(is_matched))
            else None
        )


class BenchmarkIndex:
    """An index of test items (`item_id`, `question`, `answer`), materialized in the shared directory.

    Null questions and answers are treated as empty, items without words never match, and duplicate rows are
    dropped. Each shard holds about `shard_words` words, at roughly 70 bytes per word.
    """

    def __init__(
        self,
        items: DataFrame,
        rules: LeakRules = LeakRules(),
        shard_words: int = 1_000_000,
    ):
        self._rules = rules
        hashed_df = items.select(
            F.col("item_id").cast("bigint"), "question", "answer"
        ).distinct()
        for column in ("question", "answer"):
            text_df = hashed_df.withColumn("text", F.col(column))
            hashed_df = annotate(
                text_df,
                lambda texts: [tokenize_alphanumeric(texts).to_arrow()],
                f"{column} array<bigint>",
            )
        numbered_df = hashed_df.select(
            F.monotonically_increasing_id().alias("item"),
            "item_id",
            F.concat("question", "answer").alias("words"),
            F.size("question").alias("question_size"),
        )
        self._items = materialize(numbered_df.where(F.size("words") > 0), "test_items")
        self._postings = materialize(impacts(self._entries()), "postings")
        self.shard_count = (
            self._items.agg(F.sum(F.size("words"))).first()[0] or 0
        ) // shard_words + 1

    def _entries(self) -> DataFrame:
        """Split each item into overlapping chunks, aligning the last chunk with the end of the item.

        The question is also indexed separately if the answer would dominate the score.
        """
        item_size = F.size("words")
        question_size = F.col("question_size")
        chunk_size = self._rules.entry_words
        answer_dominates = (question_size >= self._rules.min_words) & (
            question_size < item_size * 0.6
        )
        spans = self._items.withColumn(
            "span",
            F.explode(
                F.array_compact(
                    F.array(item_size, F.when(answer_dominates, question_size))
                )
            ),
        )
        width = F.least("span", F.lit(chunk_size))
        # Without overlap, an excerpt spanning a chunk boundary might match too little of either chunk to retrieve it.
        stride = -(-chunk_size // 2)
        chunks = F.transform(
            index_range(F.ceil((F.col("span") - width) / stride).cast("int") + 1),
            lambda chunk_idx: F.slice(
                "words", F.least(chunk_idx * stride, F.col("span") - width) + 1, width
            ),
        )
        entries = spans.select(
            "item", "span", F.posexplode(chunks).alias("piece", "terms")
        )
        return entries.select(F.struct("span", "item", "piece").alias("entry"), "terms")

    def shards(self) -> Iterator[_IndexShard]:
        for shard_id in range(self.shard_count):
            in_shard = F.pmod(F.xxhash64("item"), self.shard_count) == shard_id
            items = self._items.where(in_shard).toArrow()
            postings = (
                self._postings.select("entry.*", "term", "impact")
                .where(in_shard)
                .toArrow()
                .to_pandas()
            )
            # Assign entry IDs by length so the high impacts of short entries don't inflate every block's maxima.
            entries = postings.groupby(["span", "item", "piece"])
            terms = postings["term"].to_numpy().view(np.uint64)
            weights = postings["impact"].to_numpy()
            yield _IndexShard(
                rules=self._rules,
                item_ids=items["item_id"].to_pylist(),
                words=Ragged.of_hashes(items["words"].combine_chunks()),
                question_sizes=items["question_size"].to_numpy(),
                index=BlockMaxIndex.of(
                    entries.ngroup().to_numpy(), terms, weights, self._rules.min_bm25
                ),
                entry_items=pd.Index(items["item"].to_numpy()).get_indexer(
                    entries["item"].first()
                ),
            )


def _search_shard(docs: DataFrame, shard: _IndexShard) -> DataFrame:
    return annotate(docs, lambda texts: [shard.leaks(texts)], f"leaks {_LEAKS_TYPE}")


def _join_leaks(docs: DataFrame, index: BenchmarkIndex, how: str) -> DataFrame:
    """Search the shards sequentially and join the detected leaks back to the documents."""
    join_key = unique_name("key")
    keyed_df = docs.select(row_key().alias(join_key), "text")
    shard_leaks = [
        materialize(
            _search_shard(keyed_df, shard).select(
                join_key, F.explode("leaks").alias("leak")
            ),
            "leaks",
        )
        for shard in index.shards()
    ]
    leaks = (
        reduce(lambda a, b: a.union(b), shard_leaks)
        .groupBy(join_key)
        .agg(F.collect_set("leak").alias("leaks"))
    )
    return docs.join(broadcast_if_small(leaks), row_key() == F.col(join_key), how).drop(
        join_key
    )


def with_leaks(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Add a `leaks` column listing every verified item in the full `text`, sorted by ascending `item_id`.

    Each leak has its best `bm25` score and the ratios `question_overlap` and `answer_overlap`, which are null
    if that part has no words. Null and empty texts have no leaks. All rows are preserved.
    """
    if index.shard_count == 1:
        result_df = _search_shard(docs, next(index.shards()))
    else:
        result_df = _join_leaks(docs.drop("leaks"), index, "left")
    return result_df.withColumn(
        "leaks",
        F.sort_array(
            F.array_distinct(F.coalesce("leaks", F.array().cast(_LEAKS_TYPE)))
        ),
    )


def drop_contaminated(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Drop the rows in which `with_leaks` would find a leak, leaving the rest unchanged."""
    if index.shard_count > 1:
        return _join_leaks(docs, index, "left_anti")
    shard = next(index.shards())
    return filter_by_text(
        docs, lambda texts: np.array([not leaks for leaks in shard.leaks(texts)])
    )
