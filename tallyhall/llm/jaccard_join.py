"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

1. Deduplicate identical shingle sets and reduce each set to the shingles it shares with others (`shingle_index`).
2. Choose each set's prefix length from the estimated cost of its candidates (`prefix_filter`).
3. Group sets that share a bundle in their shortest prefixes under a blocking key (`hub`), the lowest of their ids.
   Bundles with the same key are processed together, so near-duplicates are grouped once or twice, not once per bundle.
4. Split the sets of a hot key into blocks. Each pair of blocks forms a *tile* of bounded size, while small keys share
   a tile. Each tile counts matches in the extended prefixes, verifies the pairs with enough matches, and returns one
   row per linked set.
5. Within a hot key, sets close enough to the consensus set are provably similar to one another. They form a clique
   (`team`) that needs no pairwise comparison, so a large group of near-duplicates is processed in linear time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from tallyhall.llm.corpus import semi_join_documents, select_texts, anti_join_documents
from tallyhall.llm.prefix_filter import (
    PREFIX_SCHEMA,
    entries,
    compute_overlaps,
    find_similar_rows,
    add_prefix_columns,
)
from tallyhall.llm.shingle_index import summarize_shingle_sets, find_shared_bundles
from tallyhall.operators.components import (
    connected_components,
    local_connected_components,
)
from tallyhall.operators.joins import skew_safe_join
from tallyhall.session import materialize

SETS_PER_BLOCK = 512
SETS_PER_SHARED_TILE = 64
CONSENSUS_SAMPLE_SIZE = 64

CLIQUE_SCHEMA = "set_id bigint, team bigint, links bigint"
TILE_KEY = ["crowded", "site", "low_block", "high_block"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if their `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.

    Texts are split on whitespace, and ASCII letters are lowercased. A text shorter than `shingle_words` words becomes
    a single shingle. A null text or a text with no words has an empty shingle set and is never linked.
    """

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"a shingle needs a word, and the similarity must be from 1 to 100 percent: {self}"
            )


def cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `n_shingles`, `component_id` and `n_links` for each `doc_id`.

    `component_id` is the lowest id in the connected component, and `n_links` is the number of similar documents.

    Rows with the same id count as one document; if their texts differ, the one with the lowest hash is used. Each row
    with a null id is returned with a null component and no links. Null or empty texts have no shingles and no links,
    and long texts are not truncated. Other columns are ignored, and empty input gives an empty result.
    """
    summaries, members, records = _build_index(docs, similarity)
    links = _build_edges(records, similarity, countable=True)
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    clustered = skew_safe_join(
        members, _find_components(links).join(link_counts, "set_id"), ["set_id"]
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, set_id) AS component_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    return clustered.union(
        summaries.filter("doc_id IS NULL").selectExpr("doc_id", "size", "doc_id", "0L")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs, and a mapping from `doc_id` to `set_id`, the lowest id with the same shingle set.

    Each pair holds two distinct sets (`set_id` < `other_id`) and their `jaccard` similarity. The number of pairs is
    quadratic in the size of a near-duplicate group, a cost that `cluster_documents` avoids. Duplicate and null ids are
    handled as in that function.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        sets, lhs, rhs, overlap = _compare_tile(tile, similarity.percent)
        ids = sets["set_id"].to_numpy()
        sizes = sets["size"].to_numpy()
        low, high = np.sort([ids[lhs], ids[rhs]], axis=0)
        return pa.table(
            {
                "set_id": low,
                "other_id": high,
                "jaccard": overlap / (sizes[lhs] + sizes[rhs] - overlap),
            }
        )

    _, members, records = _build_index(docs, similarity)
    tiles = _tiles(records, _assign_blocking_keys(records), _empty_cliques(records))
    pairs = tiles.groupBy(*TILE_KEY).applyInArrow(
        find_tile_pairs, "set_id bigint, other_id bigint, jaccard double"
    )
    return pairs, members.select("doc_id", "set_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each component. Texts with no words and rows with a null id are also kept."""
    summaries, members, records = _build_index(docs, similarity)
    components = _find_components(_build_edges(records, similarity, countable=False))
    canonical = members.filter("doc_id = set_id").join(
        components.filter("set_id != component"), "set_id", "left_anti"
    )
    # Only duplicated ids, which are rare, need their texts shuffled to pick one row.
    unique_ids = canonical.filter("n_rows = 1")
    duplicate_ids = canonical.filter("n_rows > 1")
    excluded = summaries.filter("doc_id IS NOT NULL").join(
        unique_ids, "doc_id", "left_anti"
    )
    deduplicated = anti_join_documents(docs, excluded)
    if members.filter("n_rows > 1").isEmpty():
        return deduplicated
    return deduplicated.union(
        semi_join_documents(docs, duplicate_ids).dropDuplicates(["doc_id"])
    )


def _build_index(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row summaries, each id's set and its `copies` count, and the sets that share enough to be linked."""
    summaries, hot_shingles = summarize_shingle_sets(docs, similarity.shingle_words)
    by_id = (
        summaries.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.min(struct("text_hash", "size", "fingerprint")).alias("chosen"),
            count("*").alias("n_rows"),
        )
        .select("doc_id", "n_rows", "chosen.*")
    )
    by_fingerprint = (
        by_id.filter("size > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("lowest"), count("*").alias("n"))
    )
    members = materialize(
        skew_safe_join(by_id, by_fingerprint, ["fingerprint"]).selectExpr(
            "doc_id",
            "text_hash",
            "n_rows",
            "size",
            "coalesce(lowest, doc_id) AS set_id",
            "coalesce(n, 1) AS copies",
        )
    )
    sets = members.filter("doc_id = set_id")
    distinct_texts = anti_join_documents(
        select_texts(docs), summaries.join(sets, ["doc_id", "text_hash"], "left_anti")
    )
    n_postings = sets.agg(F.sum("size")).first()[0] or 0

    n_shared = aggregate(
        "bundles.weight", lit(0).cast("bigint"), lambda acc, weight: acc + weight
    )
    candidates = (
        find_shared_bundles(
            distinct_texts, similarity.shingle_words, n_postings, hot_shingles
        )
        .join(sets.select("set_id", "size", "copies"), "set_id")
        .filter(100 * n_shared >= similarity.percent * col("size"))
    )
    with_prefixes = candidates.mapInArrow(
        lambda batches: add_prefix_columns(batches, similarity.percent),
        ", ".join([*map(" ".join, candidates.dtypes), PREFIX_SCHEMA]),
    )
    records = with_prefixes.withColumns(
        {"keys": col("bundles.bundle"), "weights": col("bundles.weight")}
    )
    return summaries, members, materialize(records.drop("bundles"))


def _assign_blocking_keys(records: DataFrame) -> DataFrame:
    """Return each set's blocking keys (`hub`) with an `indexed` flag. A pair needs at least one indexed set."""
    postings = records.select(
        "set_id", "indexing", posexplode(F.slice("keys", 1, col("probing")))
    ).selectExpr("set_id", "col AS bundle", "pos < indexing AS indexed")
    blocking_keys = (
        postings.groupBy("bundle")
        .agg(
            F.min("set_id").alias("hub"),
            expr("count(*) > 1 AND any(indexed) AS pairs_up"),
        )
        .filter("pairs_up")
    )
    assignments = skew_safe_join(postings, blocking_keys, ["bundle"], "inner")
    return materialize(
        assignments.groupBy("set_id", "hub").agg(bool_or("indexed").alias("indexed"))
    )


def _empty_cliques(records: DataFrame) -> DataFrame:
    return records.sparkSession.createDataFrame([], CLIQUE_SCHEMA).limit(0)


def _find_cliques(
    records: DataFrame, seats: DataFrame, percent: int, countable: bool
) -> DataFrame:
    """Find cliques (`team`) whose members need no pairwise comparison, and count each member's `links` within them.

    `seats` holds the blocking key assignments from `_assign_blocking_keys`.

    For any set C, define a set's distance as 100 per shingle of C that it lacks, plus `percent` per shingle it has
    outside C. Two sets are linked if their distances sum to at most (100 - percent) |C|. C is the consensus of a
    sample of a hot key's sets; the sample only affects how many sets join the clique. If `countable` is true, all
    members must be linked pairwise. Otherwise each only needs to be linked to the member nearest to C.
    """
    hot_keys = materialize(
        seats.groupBy("hub")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > SETS_PER_BLOCK)
    )
    if hot_keys.isEmpty():
        return _empty_cliques(records)
    hottest_key = (
        skew_safe_join(seats, hot_keys, ["hub"], "inner")
        .groupBy("set_id")
        .agg(F.max(struct("crowd", "hub")).alias("at"))
    )
    hot_records = materialize(
        hottest_key.select("set_id", "at.*").join(records, "set_id")
    )
    consensus = (
        hot_records.filter(
            f"set_id = hub OR pmod(xxhash64(set_id), crowd) < {CONSENSUS_SAMPLE_SIZE}"
        )
        .select("hub", posexplode(arrays_zip("keys", "weights")))
        .groupBy("hub", "col.keys", "col.weights")
        .agg(count("*").alias("votes"), count_if(col("pos") == 0).alias("voters"))
        .withColumn("voters", F.sum("voters").over(Window.partitionBy("hub")))
        .filter("2 * votes > voters")
        .groupBy("hub")
        .agg(
            collect_list(struct("keys", "weights")).alias("core"),
            F.sum("weights").alias("core_size"),
        )
    )
    # Map keys are matched by hash, whereas intersecting arrays of structs would compare every pair of entries.
    intersection_sql = "map_zip_with(map_from_arrays(keys, weights), map_from_entries(core), (key, a, b) -> nvl2(a, b, NULL))"
    overlap_sql = f"aggregate(array_compact(map_values({intersection_sql})), 0L, (total, weight) -> total + weight)"
    distances = materialize(
        skew_safe_join(hot_records, consensus, ["hub"], "inner").selectExpr(
            "set_id",
            "hub",
            "copies",
            f"100 * core_size + {percent} * size - {100 + percent} * {overlap_sql} AS distance",
            f"{100 - percent} * core_size AS allowed",
        )
    )
    if countable:
        members = distances.filter("2 * distance <= allowed")
    else:
        min_distances = distances.groupBy("hub").agg(F.min("distance").alias("nearest"))
        members = skew_safe_join(distances, min_distances, ["hub"]).filter(
            "distance + nearest <= allowed"
        )
    totals = members.groupBy("hub").agg(
        F.min("set_id").alias("team"), F.sum("copies").alias("documents")
    )
    return materialize(
        skew_safe_join(members, totals, ["hub"]).selectExpr(
            "set_id", "team", "documents - copies AS links"
        )
    )


def _tiles(records: DataFrame, seats: DataFrame, teams: DataFrame) -> DataFrame:
    """Replicate each set's record to every tile it belongs to, tagged with its `block`.

    `seats` holds the blocking key assignments and `teams` the cliques. A hot key's sets fall into three kinds, each
    with its own blocks: the largest clique, which needs no internal comparison; other non-indexed sets, which need not
    be compared with each other either; and the rest, which are compared with every set.
    """
    preceding_keys = (
        Window.partitionBy("set_id")
        .orderBy("hub")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assignments = seats.join(teams.select("set_id", "team"), "set_id", "left")
    block_ranges = (
        assignments.groupBy("hub", "team")
        .agg(count("*").alias("seats"), count_if("indexed").alias("indexed"))
        .groupBy("hub")
        .agg(
            expr("sum(seats) AS seats"),
            expr("sum(indexed) AS indexed"),
            expr(
                "max(struct(seats, indexed, team)) FILTER (WHERE team IS NOT NULL) AS main"
            ),
        )
        .selectExpr(
            "hub",
            "main.team AS main_team",
            f"seats > {SETS_PER_BLOCK} AS crowded",
            "IF(crowded, coalesce(main.seats, 0), 0) AS in_team",
            "IF(crowded, indexed - coalesce(main.indexed, 0), seats) AS open",
            f"ceil(open / {SETS_PER_BLOCK}) AS team_from",
            f"team_from + ceil(in_team / {SETS_PER_BLOCK}) AS team_to",
            f"array(0, team_from, team_to, team_to + ceil((seats - open - in_team) / {SETS_PER_BLOCK})) AS edges",
        )
        .select("hub", "main_team", "crowded", "edges")
    )
    with_earlier_keys = assignments.withColumns(
        {
            "earlier": collect_list("hub").over(preceding_keys),
            "earlier_indexed": collect_list(when(col("indexed"), col("hub"))).over(
                preceding_keys
            ),
        }
    )
    with_blocks = skew_safe_join(with_earlier_keys, block_ranges, ["hub"]).selectExpr(
        "*",
        "CASE WHEN NOT crowded THEN 0 WHEN team = main_team THEN 1 WHEN indexed THEN 0 ELSE 2 END AS kind",
        "edges[kind] + pmod(xxhash64(set_id), edges[kind + 1] - edges[kind]) AS block",
        "IF(kind = 0, 0, edges[kind + 1]) AS next_met",
        f"concat({_range_sql('0L', 'edges[kind]')}, {_range_sql('next_met', 'edges[3]')}) AS partners",
    )
    return (
        with_blocks.filter("size(partners) > 0")
        .join(records, "set_id")
        .withColumn("partner", explode("partners"))
        .selectExpr(
            f"IF(crowded, hub, pmod(xxhash64(hub), {seats.count() // SETS_PER_SHARED_TILE + 1})) AS site",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
            "coalesce(team, set_id) AS team",
            *(
                "crowded",
                "hub",
                "indexed",
                "block",
                "earlier",
                "earlier_indexed",
                *records.columns,
            ),
        )
    )


def _range_sql(start: str, end: str) -> str:
    return f"IF({start} < {end}, sequence({start}, {end} - 1), array())"


def _compare_tile(
    tile: pa.Table, percent: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's sets, followed by the left row indices, right row indices and overlaps of its similar pairs.

    To avoid duplicates, a pair is only reported at the first blocking key that both sets share and where at least one
    of them is indexed.
    """
    (sets,) = (
        tile.sort_by([("block", "ascending"), ("set_id", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    low_block_size = pc.sum(pc.equal(sets["block"], sets["low_block"])).as_py()
    on_diagonal = sets["low_block"][0] == sets["high_block"][0]
    right_offset = 0 if on_diagonal else low_block_size
    left = sets.slice(0, low_block_size)
    right = sets.slice(right_offset)

    def pairwise_operands(column: str) -> tuple[np.ndarray, np.ndarray]:
        return np.array(left[column])[:, None], np.array(right[column])

    mask = (
        np.equal(*pairwise_operands("hub"))
        & np.logical_or(*pairwise_operands("indexed"))
        & np.not_equal(*pairwise_operands("team"))
    )
    for lhs, rhs in (("earlier", "earlier_indexed"), ("earlier_indexed", "earlier")):
        mask &= compute_overlaps(entries(left[lhs]), entries(right[rhs])) == 0
    lhs, rhs, overlap = find_similar_rows(
        left, right, np.triu(mask) if on_diagonal else mask, percent
    )
    return sets, lhs, right_offset + rhs, overlap


def _build_edges(
    records: DataFrame, similarity: SimilarityConfig, countable: bool
) -> DataFrame:
    """Return edges from `set_id` to an `anchor` in its component, with partial counts of `links` to other sets' rows."""

    def summarize_tile(tile: pa.Table) -> pa.Table:
        sets, lhs, rhs, _ = _compare_tile(tile, similarity.percent)
        ids = sets["set_id"].to_numpy()
        copies = sets["copies"].to_numpy()
        link_counts = np.bincount(
            np.append(lhs, rhs), copies[np.append(rhs, lhs)], len(ids)
        ).astype(np.int64)
        anchors = ids[local_connected_components(len(ids), lhs, rhs)]
        return pa.table(
            {"set_id": ids, "anchor": anchors, "links": link_counts}
        ).filter(link_counts > 0)

    assignments = _assign_blocking_keys(records)
    cliques = _find_cliques(records, assignments, similarity.percent, countable)
    tiles = _tiles(records, assignments, cliques).groupBy(*TILE_KEY)
    return materialize(
        tiles.applyInArrow(
            summarize_tile, "set_id bigint, anchor bigint, links bigint"
        ).union(cliques)
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.selectExpr("set_id AS a", "anchor AS b")
    ).withColumnRenamed("node", "set_id")
