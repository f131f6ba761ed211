"""Compute shingle sets and index only the shingles they share.

Most shingles occur in a single set and can never match, so a set is fully described by its size and shared shingles.
Shingles that occur in exactly the same sets always match together, so they are merged into one weighted *bundle*. Two
near-duplicate copies of a book therefore share a single bundle instead of a million shingles.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    sort_array,
    struct,
)

from tallyhall.llm.corpus import get_shuffle_partitions, text_hash, select_texts
from tallyhall.llm.words import (
    CHUNK_BYTES,
    GOLDEN_RATIO_64,
    to_list_array,
    counts_to_bounds,
    iter_chunks,
    mix64,
    segment_positions,
    find_run_bounds,
    segment_sums,
    split_words,
)
from tallyhall.session import materialize_with_count, materialize, get_row_count

POSTINGS_PER_BUCKET = 1 << 20

# A shingle is hot if its postings would fill 1/16 of a bucket. It is counted exactly in chunks where several sets
# contain it. Other shingles are sampled at a fixed stride per chunk, so a hot one is expected to be sampled many times.
HOT_POSTINGS = POSTINGS_PER_BUCKET // 16
MIN_SETS_IN_CHUNK = 3
HOT_SHINGLE_MIN_COUNT = 32

# Tasks receive the most frequent hot shingles as a list, and the rest as a bitmap of at most 32 MB.
MAX_LISTED_SHINGLES = 200_000
MAX_BITMAP_WORDS = 1 << 22


@dataclass(frozen=True)
class HotShingles:
    """High-frequency shingles to salt across all buckets: some `listed` with their frequency, the rest in a `bitmap`.

    Shingles found only in the bitmap are assigned the frequency `least`. A rare shingle may collide with a hot one in
    the bitmap. Such a false positive is not bundled, but the matches are unaffected because prefix filtering is exact
    under any ordering that is consistent across sets.
    """

    listed: pd.Series
    bitmap: np.ndarray
    least: int

    def frequencies(self, shingles: np.ndarray) -> np.ndarray:
        """Return the estimated number of sets containing each shingle, or 0 if it is not hot."""
        estimates = np.append(self.listed.to_numpy(), 0)[
            self.listed.index.get_indexer(shingles)
        ]
        if len(self.bitmap):
            in_bitmap = (
                self.bitmap[(shingles >> 6) % len(self.bitmap)] >> (shingles & 63) & 1
            )
            estimates = np.maximum(estimates, in_bitmap * self.least)
        return estimates


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, and the offsets delimiting each text.

    A text with fewer than `width` words yields a single shingle of all its words. A text with no words yields none.
    """
    words = split_words(texts)
    padded_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    window_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded_hashes[offset : offset + len(window_hashes)]

    counts = np.maximum(words.counts() - width + 1, words.counts() > 0)
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(counts))
    shingles = window_hashes[
        np.repeat(starts, counts) + segment_positions(counts)
    ].view(np.int64)
    bounds = counts_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    distinct_indices = find_run_bounds(shingles, np.repeat(starts, counts))[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, bounds)


def summarize_shingle_sets(
    docs: DataFrame, width: int
) -> tuple[DataFrame, HotShingles]:
    """Return each row's `doc_id`, `text_hash`, shingle set `size` and `fingerprint`, along with the hot shingles."""
    stride = max(HOT_POSTINGS // HOT_SHINGLE_MIN_COUNT, 1)

    def summarize_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, bounds = compute_shingle_sets(chunk["text"], width)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(bounds.tolist())
            ]
            sorted_shingles = np.sort(
                shingles[np.repeat(~pd.Index(digests).duplicated(), np.diff(bounds))]
            )
            run_bounds = find_run_bounds(sorted_shingles)
            counts = np.diff(run_bounds)
            estimates = np.where(counts >= MIN_SETS_IN_CHUNK, counts, 0)
            sample = slice(
                xxhash.xxh3_64_intdigest(b"".join(digests)) % stride, None, stride
            )
            estimates[sample] = counts[sample] * np.where(estimates[sample], 1, stride)
            nonzero_indices = np.flatnonzero(estimates)
            sets = _to_single_list_array(
                doc_id=chunk["doc_id"],
                text_hash=chunk["text_hash"],
                size=np.diff(bounds),
                digest=digests,
            )
            candidates = _to_single_list_array(
                shingle=sorted_shingles[run_bounds[nonzero_indices]],
                sets=estimates[nonzero_indices],
            )
            yield pa.record_batch({"sets": sets, "repeated": candidates})

    summaries_df = materialize(
        select_texts(docs, text_hash()).mapInArrow(
            summarize_chunks,
            """sets array<struct<doc_id: bigint, text_hash: bigint, size: bigint, digest: binary>>,
            repeated array<struct<shingle: bigint, sets: bigint>>""",
        )
    )
    totals_df = (
        summaries_df.select(inline("repeated"))
        .groupBy("shingle")
        .agg(F.sum("sets").alias("sets"))
    )
    sets_df = summaries_df.select(inline("sets")).withColumnRenamed(
        "digest", "fingerprint"
    )
    return sets_df, _compact_hot_shingles(
        materialize_with_count(totals_df.where(col("sets") >= HOT_POSTINGS))
    )


def find_shared_bundles(
    docs: DataFrame, width: int, num_postings: int, hot_shingles: HotShingles
) -> DataFrame:
    """Return the shared `bundles` of each `set_id` (a text's `doc_id`), in ascending order of frequency.

    Each bundle is a struct of `frequency`, `bundle` and `weight`. All postings of a shingle are shuffled to the same
    bucket in packed arrays. Postings of `hot_shingles` are instead salted across all buckets, and each hot shingle
    remains its own bundle. Buckets are evenly sized and assigned to partitions round-robin.
    """
    num_buckets = num_postings // POSTINGS_PER_BUCKET + 1

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 2 * CHUNK_BYTES):
            doc_ids, row_indices = np.unique(
                chunk["doc_id"].to_numpy(), return_index=True
            )
            shingles, bounds = compute_shingle_sets(
                chunk["text"].take(row_indices), width
            )
            owners = np.repeat(doc_ids, np.diff(bounds))
            salt = np.where(hot_shingles.frequencies(shingles), owners, 0)
            bucket_ids = (mix64(shingles + salt) % np.uint64(num_buckets)).astype(
                np.min_scalar_type(num_buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            run_bounds = find_run_bounds(bucket_ids[order])
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[run_bounds[:-1]]].astype(np.int32),
                    "shingles": to_list_array(run_bounds, shingles[order]),
                    "owners": to_list_array(run_bounds, owners[order]),
                }
            )

    def process_bucket(bucket: pa.Table) -> pa.Table:
        shingles, owners = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ("shingles", "owners")
        )
        return _find_shared_postings(shingles, owners, hot_shingles)

    return (
        select_texts(docs)
        .mapInArrow(
            emit_postings, "bucket int, shingles array<bigint>, owners array<bigint>"
        )
        .repartitionById(get_shuffle_partitions(docs), "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, "set_id bigint, frequency bigint, bundle bigint")
        .groupBy("set_id", "frequency", "bundle")
        .agg(count("*").alias("weight"))
        .groupBy("set_id")
        .agg(
            sort_array(collect_list(struct("frequency", "bundle", "weight"))).alias(
                "bundles"
            )
        )
    )


def _compact_hot_shingles(hot_df: DataFrame) -> HotShingles:
    """Collect any number of hot shingle counts into a bounded-size list and bitmap."""
    top_shingles = (
        hot_df.orderBy(desc("sets"), "shingle").limit(MAX_LISTED_SHINGLES).toArrow()
    )
    bitmap = np.zeros(
        (
            0
            if len(top_shingles) == get_row_count(hot_df)
            else min(get_row_count(hot_df), MAX_BITMAP_WORDS)
        ),
        np.int64,
    )
    if len(bitmap):
        word_index = expr(f"pmod(shiftright(shingle, 6), {len(bitmap)}) AS word")
        words = (
            hot_df.groupBy(word_index)
            .agg(expr("bit_or(shiftleft(1L, int(shingle & 63))) AS bits"))
            .toArrow()
        )
        bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return HotShingles(
        pd.Series(top_shingles["sets"].to_numpy(), top_shingles["shingle"].to_numpy()),
        bitmap,
        HOT_POSTINGS,
    )


def _to_single_list_array(**fields: object) -> pa.ListArray:
    structs = pa.record_batch(fields).to_struct_array()
    return to_list_array(np.array([0, len(structs)]), structs)


def _find_shared_postings(
    shingles: np.ndarray, owners: np.ndarray, hot_shingles: HotShingles
) -> pa.Table:
    """Return one row per set and shared shingle. A bundle's id is a hash of the sets that contain it."""
    order = np.argsort(shingles)
    run_lengths = np.diff(find_run_bounds(shingles[order]))
    order = order[
        np.repeat(run_lengths > 1, run_lengths)
        | (hot_shingles.frequencies(shingles) > 0)[order]
    ]
    # Deduplicate: a row that appears in several chunks emits its postings once per chunk.
    postings = pd.DataFrame(
        {"shingle": shingles[order], "owner": owners[order]}
    ).drop_duplicates()
    shingles = postings["shingle"].to_numpy()
    owners = postings["owner"].to_numpy()

    run_bounds = find_run_bounds(shingles)
    distinct_shingles = shingles[run_bounds[:-1]]
    run_lengths = np.diff(run_bounds)
    hot_frequencies = hot_shingles.frequencies(distinct_shingles)
    bundle_ids = np.where(
        hot_frequencies > 0,
        distinct_shingles,
        segment_sums(mix64(owners), run_bounds).view(np.int64),
    )
    frequencies = np.where(hot_frequencies > 0, hot_frequencies, run_lengths)
    return pa.table(
        {
            "set_id": owners,
            "frequency": frequencies.repeat(run_lengths),
            "bundle": bundle_ids.repeat(run_lengths),
        }
    )
