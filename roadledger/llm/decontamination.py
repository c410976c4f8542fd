"""Detect benchmark items in training documents, including edited or paraphrased copies.

1. Count the items' words across the corpus. An item's *seeds* are its word n-grams that are
   unlikely to occur by chance. Rarity is estimated from word frequencies rather than the n-gram's
   own count, so an item that has leaked a million times keeps its seeds.
2. Extract the passages around possible hits, using a fixed-size Bloom filter of the seeds.
3. Join passages to items on their seeds, and score each pair by local alignment.

Texts are never shuffled, and neither table is collected or broadcast. Both sides of each join are
materialized, so adaptive query execution can split partitions skewed by a frequent seed or item.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    ceil,
    count_distinct,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    percent_rank,
    posexplode,
    product,
    size,
    struct,
)

from roadledger.functions.measures import zero_if_null
from roadledger.llm.alignment import MATCH, align
from roadledger.llm.frames import (
    Columns,
    build_id_filter,
    select_keyed_texts,
    map_batches,
    select_columns_like,
)
from roadledger.llm.ragged import (
    as_lists,
    lengths_to_bounds,
    flat_values,
    concat_ranges,
)
from roadledger.llm.words import Words, hash_ngrams
from roadledger.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

# Number of 64-bit cells per Bloom filter (8 MB), regardless of the item count. As the filter
# saturates, more false positives reach the join, which drops them.
BLOOM_FILTER_CELLS = 1 << 20
# Search for a match up to this multiple of the item's length before and after its seeds.
CONTEXT_WINDOW_FACTOR = 2


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for selecting seeds and accepting matches.

    Seeds are n-grams of ``seed_words`` words with an estimated probability of at most
    ``seed_chance`` that occur in at most ``seed_items`` items, which excludes template boilerplate.
    The rarer half of an item's n-grams are always seeds.

    A match must score at least as much as an exact match of ``least_share`` of the item's words.
    That word count has a floor of ``fewest_words`` (or the full length of a shorter item) and is
    capped at ``enough_words``.
    """

    seed_words: int = 3
    seed_chance: float = 1e-7
    seed_items: int = 8
    least_share: float = 0.5
    fewest_words: int = 8
    enough_words: int = 13

    def least_score(self, item_length: Column) -> Column:
        min_words = greatest(
            ceil(item_length * self.least_share), lit(self.fewest_words)
        )
        return MATCH * least(min_words, item_length, lit(self.enough_words))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return one row for each document passage that matches a benchmark item.

    The columns are ``doc_id``, ``item_id``, the alignment ``score``, ``similarity`` as a fraction
    of an exact match's score, and the ``start_word`` and ``end_word`` offsets in the document.
    Words are lowercased sequences of letters and digits.

    Null texts and items shorter than a seed never match. Rows with a null id are dropped, and
    duplicate rows count once. Other columns are ignored, and an empty input returns no rows.
    """
    return materialize_with_cleanup(
        lambda: _find_leaks_in_texts(select_keyed_texts(docs), benchmark, thresholds)
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return the ``contaminated`` flag, ``n_items`` matched and best match per row of ``docs``.

    The best match has the highest similarity, then the lowest item id. It is null for clean rows.
    """
    leaks = find_leaks(docs, benchmark, thresholds)
    sort_key = struct(-F.col("similarity"), "item_id", "start_word", "end_word")
    leak_summary = leaks.groupBy("doc_id").agg(
        count_distinct("item_id").alias("n_items"),
        min_by(struct(*leaks.columns[1:]), sort_key).alias("leak"),
    )
    return (
        docs.select("doc_id")
        .join(leak_summary, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("leak").alias("contaminated"),
            zero_if_null("n_items").alias("n_items"),
            "leak.*",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a leak, keeping all columns and any rows with a null id."""
    leaked_ids = build_id_filter(
        find_leaks(docs, benchmark, thresholds).select("doc_id").distinct()
    )
    return select_columns_like(docs.join(leaked_ids, "doc_id", "left_anti"), docs)


def _find_leaks_in_texts(
    texts: DataFrame, benchmark: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    items, metrics = materialize_with_metrics(
        _hash_benchmark_items(benchmark, thresholds.seed_words),
        longest=F.max(size("item_words")),
    )
    seeds = materialize(_select_seeds(items, texts, thresholds))
    context_words = CONTEXT_WINDOW_FACTOR * (metrics["longest"] or 0)
    passages = materialize(
        _extract_candidate_passages(
            texts, _BloomFilter(seeds, "seed"), thresholds, context_words
        )
    )
    candidates = (
        passages.select("passage", inline("hits"))
        .join(seeds, "seed")
        .groupBy("passage", "item")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .join(passages, "passage")
        .join(items, "item")
        .select("doc_id", "item_id", "start", "first", "last", "item_words", "words")
    )
    aligned = map_batches(
        candidates,
        _align_candidates,
        "doc_id bigint, item_id bigint, size int, score int, start_word bigint, end_word bigint",
    )
    similarity = (F.col("score") / (MATCH * F.col("size"))).alias("similarity")
    return (
        aligned.filter(F.col("score") >= thresholds.least_score(F.col("size")))
        .select("doc_id", "item_id", "score", similarity, "start_word", "end_word")
        .distinct()
    )


class _BloomFilter:
    """A Bloom filter of 64-bit hashes, each of which sets two bits of one cell."""

    def __init__(self, rows: DataFrame, column: str) -> None:
        bits = expr(
            f"shiftleft(1L, {column} >> 32 & 63) | shiftleft(1L, {column} >> 40 & 63)"
        )
        cell = F.col(column).bitwiseAND(BLOOM_FILTER_CELLS - 1).alias("cell")
        cell_bits = rows.groupBy(cell).agg(bit_or(bits).alias("bits")).toArrow()
        self._cells = cell_bits["cell"].to_numpy()
        self._bits = cell_bits["bits"].to_numpy()

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        table = np.zeros(BLOOM_FILTER_CELLS, np.int64)
        table[self._cells] = self._bits
        bits = 1 << (hashes >> 32 & 63) | 1 << (hashes >> 40 & 63)
        return table[hashes & (BLOOM_FILTER_CELLS - 1)] & bits == bits


def _hash_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Hash each item's words and n-grams, and add a unique surrogate key, ``item``."""

    def hash_batch(ids: pa.Array, texts: pa.Array) -> Columns:
        words = Words.normalized(texts)
        hashes, (starts, bounds) = words.hashes(), words.run_starts(seed_words)
        ngrams = hash_ngrams(hashes, seed_words)[starts].view(np.int64)
        return (
            ids,
            as_lists(hashes.view(np.int64), words.bounds),
            as_lists(ngrams, bounds),
        )

    schema = "item_id bigint, item_words array<bigint>, runs array<bigint>"
    items = map_batches(select_keyed_texts(benchmark, "item_id"), hash_batch, schema)
    return items.withColumn("item", monotonically_increasing_id())


def _select_seeds(
    items: DataFrame, texts: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    """Select each item's rare n-grams and return the distinct ``(seed, item)`` pairs."""
    words = items.select(
        "item", posexplode(arrays_zip("item_words", "runs")).alias("place", "at")
    ).select(
        "item",
        "place",
        F.col("at.item_words").alias("word"),
        F.col("at.runs").alias("seed"),
    )
    word_counts, metrics = materialize_with_metrics(
        _count_words(texts, _BloomFilter(words, "word")), total=F.sum("count")
    )
    frequency = (zero_if_null("count") + 1) / ((metrics["total"] or 0) + 1)
    item_counts = materialize(
        words.groupBy("seed").agg(count_distinct("item").alias("holders"))
    )
    clamped_count = greatest("holders", lit(thresholds.seed_items))
    is_rare = (F.col("chance") <= thresholds.seed_chance) & (
        clamped_count == thresholds.seed_items
    )
    item_window = Window.partitionBy("item")
    ngram_window = item_window.orderBy("place").rowsBetween(
        0, thresholds.seed_words - 1
    )
    return (
        words.join(word_counts, "word", "left")
        .withColumn("chance", product(frequency).over(ngram_window))
        .join(item_counts, "seed")
        .withColumn(
            "rarer", percent_rank().over(item_window.orderBy(clamped_count, "chance"))
        )
        .filter(is_rare | (F.col("rarer") <= 0.5))
        .select("seed", "item")
        .distinct()
    )


def _count_words(texts: DataFrame, word_filter: _BloomFilter) -> DataFrame:
    """Count each word that passes ``word_filter``, and total all others under a null word."""

    def count_batch(texts: pa.Array) -> Columns:
        hashes = Words.normalized(texts).hashes().view(np.int64)
        words, counts = np.unique(
            hashes[word_filter.may_hold(hashes)], return_counts=True
        )
        return [*words.tolist(), None], np.append(counts, len(hashes) - counts.sum())

    partial_counts = map_batches(
        texts.select("text"), count_batch, "word bigint, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _extract_candidate_passages(
    texts: DataFrame,
    seed_filter: _BloomFilter,
    thresholds: MatchThresholds,
    context_words: int,
) -> DataFrame:
    """Extract the ``words`` within ``context_words`` of possible seed ``hits``.

    ``start`` is the passage's word offset in its document.
    """

    def extract_batch(ids: pa.Array, texts: pa.Array) -> Columns:
        words = Words.normalized(texts)
        hashes, (starts, _) = words.hashes(), words.run_starts(thresholds.seed_words)
        ngrams = hash_ngrams(hashes, thresholds.seed_words).view(np.int64)
        hits = starts[seed_filter.may_hold(ngrams[starts])]
        doc_idx = np.searchsorted(words.bounds, hits, side="right") - 1
        lows = np.maximum(hits - context_words, words.bounds[doc_idx])
        highs = np.minimum(hits + context_words, words.bounds[doc_idx + 1])
        first_hits = np.flatnonzero(lows >= np.append(0, highs[:-1]))
        bounds = np.append(first_hits, len(hits))
        lows, lengths = lows[first_hits], highs[bounds[1:] - 1] - lows[first_hits]
        offsets = hits - np.repeat(lows, np.diff(bounds))
        return (
            ids.take(doc_idx[first_hits]),
            lows - words.bounds[doc_idx[first_hits]],
            as_lists(
                hashes[concat_ranges(lows, lengths)].view(np.int64),
                lengths_to_bounds(lengths),
            ),
            as_lists(
                pa.StructArray.from_arrays([ngrams[hits], offsets], ["seed", "place"]),
                bounds,
            ),
        )

    schema = (
        "doc_id bigint, start bigint, words array<bigint>, "
        "hits array<struct<seed: bigint, place: bigint>>"
    )
    return map_batches(texts, extract_batch, schema).withColumn(
        "passage", monotonically_increasing_id()
    )


def _align_candidates(
    doc_ids: pa.Array, item_ids: pa.Array, *columns: pa.Array
) -> Columns:
    *offsets, items, passages = columns
    words = (
        np.split(flat, bounds[1:-1])
        for flat, bounds in map(flat_values, (items, passages))
    )
    results = []
    for start, first, last, item, passage in zip(
        *(col.to_pylist() for col in offsets), *words
    ):
        low = max(first - CONTEXT_WINDOW_FACTOR * len(item), 0)
        match = align(item, passage[low : last + CONTEXT_WINDOW_FACTOR * len(item)])
        results.append(
            (len(item), match.score, start + low + match.start, start + low + match.end)
        )
    return doc_ids, item_ids, *zip(*results)
