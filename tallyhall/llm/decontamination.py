"""Find benchmark passages in a corpus, including near matches with word substitutions.

Each sliding window of words is hashed once per mask, and each mask skips different positions (spaced seeds). The
corpus and benchmark are joined on these seeds, and each candidate pair of windows is then verified word by word. The
masks are lossless: for any allowed set of substitutions, at least one mask skips all of them.

The corpus produces several seeds per word, so seeds are prefiltered with a size-capped Bloom filter before rows are
emitted. A benchmark that saturates the filter sends more rows to the join but does not change the result.

Items that share a template turn the seeds covering only that template into hot keys. Each hot seed is replaced with
fine-grained seeds, which skip no more positions than the substitution limit. All windows sharing a fine-grained seed
match equally, so only one is kept per seed, which limits each document window to a few candidate items.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    collect_set,
    count_if,
    exp,
    expr,
    isnotnull,
    log,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    zip_with,
)

from tallyhall.llm.corpus import (
    text_hash,
    select_texts,
    text_or_empty,
    anti_join_documents,
)
from tallyhall.llm.words import (
    TokenizedTexts,
    to_list_array,
    iter_chunks,
    mix64,
    split_terms,
)
from tallyhall.operators.joins import skew_safe_join, union_by_name
from tallyhall.session import (
    materialize_with_count,
    materialize_keys,
    materialize_with_metrics,
    get_row_count,
)

BLOOM_BITS_PER_SEED = 64
MAX_BLOOM_BITS = 1 << 28
BLOOM_NUM_HASHES = 6

# Each seed row includes its window, so a broadcast of this many rows is about 30 MB.
MAX_BROADCAST_SEEDS = 200_000

# A seed shared by more benchmark windows than this is treated as a hot key.
MAX_WINDOWS_PER_SEED = 8

ITEM_SEEDS_SCHEMA = (
    "item_id bigint, seed bigint, item_words array<bigint>, tolerated bigint"
)
ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: `window` consecutive words of a benchmark item, with at most `substitutions` words replaced.

    Items shorter than the window must match in full, with proportionally fewer substitutions. Items with fewer than
    `shortest_item` words must match exactly, because near matches occur by chance. Such an exact match is significant
    only if its expected count under a unigram model of the corpus is below `chance_matches`.
    Single-word items are never significant. Matching ignores case and punctuation.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8
    chance_matches: float = 1e-4

    def __post_init__(self) -> None:
        if not (
            2 <= self.shortest_item <= self.window
            and 0 <= self.substitutions <= self.window // 3
        ):
            raise ValueError(
                f"edited items need 2 words to a window's worth, at most a third replaced: {self}"
            )

    def tolerated(self, width: int) -> int:
        return (
            self.substitutions * width // self.window
            if width >= self.shortest_item
            else 0
        )

    def masks(self, width: int) -> list[list[int]]:
        """Return the positions included in each mask.

        Positions are assigned round-robin to k + 2 groups, where k is the substitution limit. At least two groups
        therefore contain no substitution, and there is one mask for each pair of groups.
        """
        num_groups = self.tolerated(width) + 2
        return [
            [pos for pos in range(width) if pos % num_groups in pair]
            for pair in combinations(range(num_groups), 2)
        ]

    def gaps(self, width: int) -> list[tuple[int, ...]]:
        """Return the positions skipped by each fine-grained mask: all combinations up to the substitution limit."""
        return [
            gap
            for count in range(self.tolerated(width) + 1)
            for gap in combinations(range(width), count)
        ]


@dataclass(frozen=True)
class SeedIndex:
    """Materialized benchmark `seeds`, window `widths`, and Bloom filters of indexed (`wanted`) and hot (`crowded`) seeds."""

    seeds: DataFrame
    widths: Sequence[int]
    wanted: np.ndarray
    crowded: np.ndarray | None


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the text spans that overlap the benchmark, deduplicated per `doc_id` and `text_hash`.

    `start` and `end` (exclusive) are code point offsets. `item_ids` lists the closest item for each window in the
    span, breaking ties by lowest id, and `substitutions` is the minimum across those windows.
    A span is `significant` unless it only matches short items that could occur by chance. Null, empty and duplicate
    items have no effect; an item with a null id is matched but omitted from `item_ids`.
    """
    index = _build_seed_index(benchmark, config)
    texts = select_texts(docs, text_hash()).withColumn("text", make_valid_utf8("text"))
    mismatches = zip_with(
        "words", "item_words", lambda doc_word, item_word: doc_word != item_word
    )
    matches = _find_seed_hits(texts, index, config).withColumn(
        "substitutions", size(array_remove(mismatches, False))
    )
    matches = matches.filter("substitutions <= tolerated")
    is_significant = size("words") >= config.shortest_item
    if min(index.widths, default=config.window) < config.shortest_item:
        matches = skew_safe_join(
            matches, _find_significant_short_items(texts, index.seeds, config), ["seed"]
        )
        is_significant |= isnotnull("expected")
    windows = matches.groupBy(*ROW_KEY, "start", "end").agg(
        F.min(struct("substitutions", "item_id")).alias("closest"),
        F.max(is_significant).alias("significant"),
    )
    return _merged(windows)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, total `overlap_chars` and sorted `passages` for each input row.

    A row is contaminated if it has a significant passage. A null or empty text, or an empty benchmark, yields false, 0
    and no passages. Long texts are not truncated. Duplicate rows get identical results, extra columns are ignored, and
    empty input yields empty output.
    """
    passage = struct("start", "end", "item_ids", "substitutions", "significant")
    doc_overlaps = (
        find_benchmark_passages(docs, benchmark, config)
        .groupBy(*ROW_KEY)
        .agg(
            F.max("significant").alias("contaminated"),
            F.sum(col("end") - col("start")).alias("overlap_chars"),
            sort_array(collect_list(passage)).alias("passages"),
        )
    )
    return skew_safe_join(
        select_texts(docs, text_hash()).drop("text"), doc_overlaps, ROW_KEY
    ).selectExpr(
        "doc_id",
        "contaminated IS TRUE AS contaminated",
        "coalesce(overlap_chars, 0) AS overlap_chars",
        "coalesce(passages, array()) AS passages",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows that contain a significant passage, preserving all columns. Null and empty texts are kept."""
    return anti_join_documents(
        docs, find_benchmark_passages(docs, benchmark, config).filter("significant")
    )


def _build_seed_index(benchmark: DataFrame, config: OverlapConfig) -> SeedIndex:
    items = benchmark.select(
        col("item_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    seeds, metrics = materialize_with_metrics(
        items.mapInArrow(
            lambda batches: _generate_item_seeds(batches, config), ITEM_SEEDS_SCHEMA
        )
        .groupBy("seed", "item_words", "tolerated")
        .agg(F.min("item_id").alias("item_id")),
        widths=collect_set(size("item_words")),
    )
    hot_seeds = materialize_with_count(
        seeds.groupBy("seed")
        .count()
        .filter(col("count") > MAX_WINDOWS_PER_SEED)
        .select("seed")
    )
    if not get_row_count(hot_seeds):
        return SeedIndex(
            seeds, list(metrics["widths"]), _build_bloom_filter(seeds), None
        )
    fine_seeds = (
        skew_safe_join(seeds, hot_seeds, ["seed"], "left_semi")
        .groupBy("item_words")
        .agg(F.min("item_id").alias("item_id"))
        .mapInArrow(
            lambda batches: _generate_fine_item_seeds(batches, config),
            ITEM_SEEDS_SCHEMA,
        )
        .groupBy("seed")
        .agg(F.min(struct("item_id", "item_words", "tolerated")).alias("lowest"))
    )
    seeds = materialize_with_count(
        union_by_name(
            skew_safe_join(seeds, hot_seeds, ["seed"], "left_anti"),
            fine_seeds.select("seed", "lowest.*"),
        )
    )
    return SeedIndex(
        seeds,
        list(metrics["widths"]),
        _build_bloom_filter(seeds),
        _build_bloom_filter(hot_seeds),
    )


def _find_seed_hits(
    texts: DataFrame, index: SeedIndex, config: OverlapConfig
) -> DataFrame:
    """Join document windows to benchmark windows on `seed`, returning one candidate row per shared seed."""
    widths = index.widths
    bloom_filters = (index.wanted, index.crowded)
    doc_seeds = texts.mapInArrow(
        lambda batches: _generate_document_seeds(
            batches, config, widths, *bloom_filters
        ),
        "doc_id bigint, text_hash bigint, seed bigint, words array<bigint>, start bigint, end bigint",
    )
    item_seeds = index.seeds.hint(
        "broadcast" if get_row_count(index.seeds) <= MAX_BROADCAST_SEEDS else "merge"
    )
    return skew_safe_join(doc_seeds, item_seeds, ["seed"], "inner")


def _find_significant_short_items(
    texts: DataFrame, item_seeds: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the single `seed` and `expected` chance match count of each short item unlikely to occur by chance."""
    short_items = item_seeds.filter(size("item_words") < config.shortest_item)
    item_words = short_items.selectExpr("seed", "explode(item_words) AS word")
    word_filter = _build_bloom_filter(
        materialize_with_count(item_words.selectExpr("word AS seed").distinct())
    )

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            hashes = split_terms(chunk["text"]).hashes()
            words, counts = np.unique(
                hashes[_probe_bloom_filter(hashes, word_filter)].view(np.int64),
                return_counts=True,
            )
            # Count all other words under the sentinel 0 so they still contribute to the total.
            yield pa.record_batch(
                {
                    "word": np.append(words, 0),
                    "uses": np.append(counts, len(hashes) - counts.sum()),
                }
            )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word bigint, uses bigint"
    )
    word_counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")),
        total=F.sum("uses"),
    )
    total_words = metrics["total"] or 1
    expected = (total_words * exp(F.sum(log(col("uses") / total_words)))).alias(
        "expected"
    )
    expected_counts = (
        skew_safe_join(item_words, word_counts, ["word"], "inner")
        .groupBy("seed")
        .agg(expected)
    )
    return materialize_keys(
        expected_counts.filter(col("expected") < config.chance_matches)
    )


def _merged(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping windows into contiguous spans (gaps and islands)."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("stretch", count_if("after_gap").over(window_spec))
        .groupBy(*ROW_KEY, "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            sort_array(collect_set("closest.item_id")).alias("item_ids"),
            F.min("closest.substitutions").alias("substitutions"),
            F.max("significant").alias("significant"),
        )
        .drop("stretch")
    )


def _odd_multipliers(count: int) -> np.ndarray:
    return mix64(np.arange(count) + (count << 32)) | 1


def _compute_seeds(
    hashes: np.ndarray, width: int, config: OverlapConfig
) -> Iterator[np.ndarray]:
    """Yield one array per mask, holding the seed of the window starting at each word."""
    num_windows = max(len(hashes) - width + 1, 0)
    terms = [
        hashes[pos : pos + num_windows] * multiplier
        for pos, multiplier in enumerate(_odd_multipliers(width))
    ]
    for first_pos, *other_positions in config.masks(width):
        seeds = terms[first_pos].copy()
        for pos in other_positions:
            seeds += terms[pos]
        yield seeds


def _compute_fine_seeds(
    hashes: np.ndarray, starts: np.ndarray, width: int, config: OverlapConfig
) -> Iterator[np.ndarray]:
    """Yield one array per fine-grained mask, holding the seeds of the windows at word indices `starts`."""
    terms = hashes[starts[:, None] + np.arange(width)] * _odd_multipliers(width)
    window_hashes = terms.sum(axis=1)
    for gap in config.gaps(width) if len(starts) else []:
        yield window_hashes - terms[:, list(gap)].sum(axis=1)


def _filter_in_bounds_windows(
    words: TokenizedTexts, starts: np.ndarray, width: int
) -> np.ndarray:
    return starts[
        starts + width
        <= words.bounds[np.searchsorted(words.bounds, starts, side="right")]
    ]


def _extract_windows(
    hashes: np.ndarray, starts: np.ndarray, width: int
) -> pa.ListArray:
    windows = hashes[starts[:, None] + np.arange(width)]
    return to_list_array(
        np.arange(len(starts) + 1) * width, windows.ravel().view(np.int64)
    )


def _generate_item_seeds(
    batches: Iterable[pa.RecordBatch], config: OverlapConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_terms(chunk["text"])
        hashes = words.hashes()
        row_indices = words.owners()
        widths = np.minimum(words.counts(), config.window)
        for width in np.unique(widths[widths > 0]).tolist():
            starts = _filter_in_bounds_windows(
                words, np.flatnonzero(widths[row_indices] == width), width
            )
            for seeds in _compute_seeds(hashes, width, config):
                yield pa.record_batch(
                    {
                        "item_id": chunk["item_id"].take(row_indices[starts]),
                        "seed": seeds[starts].view(np.int64),
                        "item_words": _extract_windows(hashes, starts, width),
                        "tolerated": np.full(len(starts), config.tolerated(width)),
                    }
                )


def _generate_fine_item_seeds(
    batches: Iterable[pa.RecordBatch], config: OverlapConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = batch["item_words"].value_lengths().to_numpy()
        for width in np.unique(widths).tolist():
            windows = batch.filter(widths == width)
            hashes = windows["item_words"].flatten().to_numpy().view(np.uint64)
            num_windows = len(windows)
            for seeds in _compute_fine_seeds(
                hashes, np.arange(num_windows) * width, width, config
            ):
                yield pa.record_batch(
                    {
                        "item_id": windows["item_id"],
                        "seed": seeds.view(np.int64),
                        "item_words": windows["item_words"],
                        "tolerated": np.full(num_windows, config.tolerated(width)),
                    }
                )


def _generate_document_seeds(
    batches: Iterable[pa.RecordBatch],
    config: OverlapConfig,
    widths: Sequence[int],
    seed_filter: np.ndarray,
    hot_seed_filter: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_terms(chunk["text"])
        hashes = words.hashes()
        for width in widths:
            hits, hot_starts = [], np.zeros(0, np.int64)
            for seeds in _compute_seeds(hashes, width, config):
                hit_indices = _filter_in_bounds_windows(
                    words, _probe_bloom_filter(seeds, seed_filter), width
                )
                hits.append((hit_indices, seeds[hit_indices].view(np.int64)))
                if hot_seed_filter is not None:
                    hot_starts = np.union1d(
                        hot_starts,
                        _filter_in_bounds_windows(
                            words, _probe_bloom_filter(seeds, hot_seed_filter), width
                        ),
                    )
            for seeds in _compute_fine_seeds(hashes, hot_starts, width, config):
                hit_indices = _probe_bloom_filter(seeds, seed_filter)
                hits.append(
                    (hot_starts[hit_indices], seeds[hit_indices].view(np.int64))
                )
            starts, seeds = np.concatenate(hits, axis=1)
            row_indices, char_starts, char_ends = words.spans(
                starts, starts + width - 1
            )
            key_columns = {name: chunk[name].take(row_indices) for name in ROW_KEY}
            yield pa.record_batch(
                key_columns
                | {
                    "seed": seeds,
                    "words": _extract_windows(hashes, starts, width),
                    "start": char_starts,
                    "end": char_ends,
                }
            )


def _bloom_bit_positions(
    seeds: np.ndarray, multiplier: np.uint64, num_bits: int
) -> np.ndarray:
    """Return each seed's bit position under one multiply-shift hash function. `num_bits` must be a power of two."""
    return ((seeds.view(np.uint64) * multiplier) >> (65 - num_bits.bit_length())).view(
        np.int64
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter, as a byte array, from seeds materialized with a row count."""
    num_bits = min(
        BLOOM_BITS_PER_SEED << get_row_count(item_seeds).bit_length(), MAX_BLOOM_BITS
    )

    def generate_bit_positions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for multiplier in _odd_multipliers(BLOOM_NUM_HASHES):
                yield pa.record_batch(
                    {
                        "bit": _bloom_bit_positions(
                            batch["seed"].to_numpy(), multiplier, num_bits
                        )
                    }
                )

    nonzero_cells = (
        item_seeds.select("seed")
        .mapInArrow(generate_bit_positions, "bit bigint")
        .groupBy(expr("bit DIV 64 AS cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of seeds that may be in the filter. Each hash function checks only the remaining candidates."""
    candidate_indices = np.arange(len(seeds))
    for multiplier in _odd_multipliers(BLOOM_NUM_HASHES):
        bits = _bloom_bit_positions(seeds, multiplier, 8 * len(bloom_filter))
        hits = np.flatnonzero(
            (bloom_filter[bits >> 3] >> (bits.astype(np.uint8) & 7) & 1).view(bool)
        )
        candidate_indices = candidate_indices[hits]
        seeds = seeds[hits]
    return candidate_indices
