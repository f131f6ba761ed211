"""Detect vote rings: accounts that repeatedly give the same rating to the same groups at about the same time.

A self-join of each group's votes would be quadratic. Three lossless optimizations avoid it: votes with no match
are dropped, accounts with identical matches are collapsed into one bloc, and each account's highest-density
votes are used only to verify candidate pairs generated from its other votes (prefix filtering). Accounts whose
other votes are also dense are compared in blocks (see `mobs`), so a large ring does not produce a row per pair.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_xor,
    col,
    count,
    desc,
    expr,
    lit,
    xxhash64,
)

from tallyhall.functions.clock import MICROS_PER_SECOND, epoch_micros, time_bucket
from tallyhall.operators.components import connected_components
from tallyhall.operators.joins import skew_safe_join, union_by_name
from tallyhall.operators.ordered import look_back
from tallyhall.operators.ranking import top_n_per_group
from tallyhall.plans.network.mobs import find_heavy_links, find_dense_links
from tallyhall.session import materialize, materialize_with_metrics
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.tables import VOTES
from tallyhall.sources.warehouse import Warehouse

AGREEMENT_WINDOW_SECONDS = 3600
MIN_AGREEMENTS = 3

# `in_mob` accounts with up to this many votes are replicated to each of their buckets; larger ones are compared per vote.
MAX_VOTES_PER_ARRAY = 256

# Maximum number of matches per vote for which candidate pairs are enumerated individually.
MAX_PAIRWISE_BUCKET_SIZE = 32

AGREEMENT_WINDOW_MICROS = AGREEMENT_WINDOW_SECONDS * MICROS_PER_SECOND
AGREEMENT_KEY = ["group_id", "vote"]


def find_agreeing_votes(votes: DataFrame) -> DataFrame:
    """Return the votes that match at least one other vote, with their epoch time `at` and `hour` bucket.

    Votes with the same group and rating have the same `circle` if they match exactly the same votes. They all
    share one `crowd` value: the largest number of votes in any of their agreement windows.
    """
    timed_votes = votes.withColumns(
        {
            "at": epoch_micros("vote_date"),
            "hour": time_bucket("vote_date", AGREEMENT_WINDOW_SECONDS),
        }
    )
    # Sweep line in ascending time: a vote enters the window before its timestamp and exits after it.
    events_expr = f"stack(3, at - {AGREEMENT_WINDOW_MICROS}, count, at, 0L, at + {AGREEMENT_WINDOW_MICROS + 1}, -count) AS (at, step)"
    running_counts = look_back(
        timed_votes.groupBy(*AGREEMENT_KEY, "at")
        .count()
        .selectExpr(*AGREEMENT_KEY, events_expr),
        AGREEMENT_KEY,
        ["at", col("step") == 0, "step"],
        sums={"within_reach": col("step"), "circle": F.abs("step")},
    )
    matched_times = materialize(running_counts.filter("step = 0 AND within_reach > 1"))
    peak_counts = matched_times.groupBy(*AGREEMENT_KEY).agg(
        F.max("within_reach").alias("crowd")
    )
    matched_votes = skew_safe_join(
        timed_votes,
        skew_safe_join(matched_times, peak_counts, AGREEMENT_KEY),
        [*AGREEMENT_KEY, "at"],
        "inner",
    )
    return matched_votes.select(
        "user_id", *AGREEMENT_KEY, "at", "hour", "circle", "crowd"
    )


def assign_voting_blocs(votes: DataFrame) -> DataFrame:
    """Assign each account with enough votes a `bloc` (lowest ID with the same fingerprint) and its densest groups (`crowded`)."""
    densest_votes = (
        top_n_per_group(votes, ["user_id"], [desc("crowd"), "group_id"], MIN_AGREEMENTS)
        .groupBy("user_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(position, group_id, crowd))) AS busiest"
            )
        )
    )
    hashes = (bit_xor(xxhash64(lit(seed), *AGREEMENT_KEY, "circle")) for seed in (1, 2))
    fingerprints = votes.groupBy("user_id").agg(
        count("*").alias("entries"), array(*hashes).alias("fingerprint")
    )
    accounts = materialize(
        fingerprints.filter(col("entries") >= MIN_AGREEMENTS).join(
            densest_votes, "user_id"
        )
    )
    bloc_key = ["entries", "fingerprint"]
    blocs = accounts.groupBy(*bloc_key).agg(
        F.min("user_id").alias("bloc"), count("*").alias("accounts")
    )
    return skew_safe_join(accounts, blocs, bloc_key).selectExpr(
        *("user_id", "bloc", "accounts", "entries"),
        f"slice(busiest.group_id, 1, {MIN_AGREEMENTS - 1}) AS crowded",
        f"busiest[{MIN_AGREEMENTS - 1}].crowd > {MAX_PAIRWISE_BUCKET_SIZE} AS in_mob",
    )


def find_sparse_links(bloc_votes: DataFrame) -> DataFrame:
    """Return links where at least one bloc is not `in_mob`, in both directions: `bloc`, `anchor` and its size, `partners`.

    Uses prefix filtering: a pair's lowest-density agreement cannot be among either side's densest votes, because
    the other agreements sort before it on both sides. Only the remaining (`telling`) votes need to generate candidates.
    """

    def aliased_columns(side: str) -> list[str]:
        return [
            f"bloc AS {side}",
            *(
                f"{column} AS {side}_{column}"
                for column in ("at", "crowded", "accounts")
            ),
        ]

    prefix_votes = bloc_votes.filter("telling")
    pair_columns = ["a", "b", "a_accounts", "b_accounts"]
    adjacent_hours = "explode(sequence(hour - 1, hour + 1)) AS hour"
    probe_votes = prefix_votes.filter("NOT in_mob").selectExpr(
        *AGREEMENT_KEY, adjacent_hours, *aliased_columns("a")
    )
    candidate_pairs = materialize(
        skew_safe_join(
            probe_votes,
            prefix_votes.selectExpr(
                *AGREEMENT_KEY, "hour", "in_mob", *aliased_columns("b")
            ),
            [*AGREEMENT_KEY, "hour"],
            "inner",
        )
        .filter(f"(a < b OR in_mob) AND abs(a_at - b_at) <= {AGREEMENT_WINDOW_MICROS}")
        .groupBy(
            *pair_columns, array_union("a_crowded", "b_crowded").alias("unchecked")
        )
        .agg(count("*").alias("agreements"))
    )
    pairs_to_verify = candidate_pairs.selectExpr(
        *pair_columns, "explode(unchecked) AS group_id"
    )
    for side in "ab":
        side_votes = bloc_votes.selectExpr(
            f"bloc AS {side}", "group_id", f"vote AS {side}_vote", f"at AS {side}_at"
        )
        pairs_to_verify = skew_safe_join(
            pairs_to_verify, side_votes, [side, "group_id"], "inner"
        )
    extra_agreements = pairs_to_verify.filter(
        f"a_vote = b_vote AND abs(a_at - b_at) <= {AGREEMENT_WINDOW_MICROS}"
    ).selectExpr(*pair_columns, "1 AS agreements")
    totals = (
        union_by_name(candidate_pairs, extra_agreements)
        .groupBy(*pair_columns)
        .agg(F.sum("agreements").alias("agreements"))
    )
    return totals.filter(col("agreements") >= MIN_AGREEMENTS).selectExpr(
        "stack(2, a, b, b_accounts, b, a, a_accounts) AS (bloc, anchor, partners)"
    )


def build_bloc_links(votes: DataFrame, blocs: DataFrame) -> DataFrame:
    """Build the edges that connect each ring. Per `bloc`, `partners` sums to the number of linked accounts outside it."""
    bloc_votes = skew_safe_join(
        votes.withColumnRenamed("user_id", "bloc"),
        blocs.drop("user_id"),
        ["bloc"],
        "inner",
    )
    is_light = col("entries") <= MAX_VOTES_PER_ARRAY
    bloc_votes, dense_vote_counts = materialize_with_metrics(
        bloc_votes.withColumns(
            {
                "telling": expr("NOT array_contains(crowded, group_id)"),
                "minor": is_light,
            }
        ),
        light=expr("count_if(in_mob AND minor)"),
        heavy=expr("count_if(in_mob AND NOT minor)"),
    )
    links = find_sparse_links(bloc_votes)
    if dense_vote_counts["light"]:
        links = links.union(
            find_dense_links(
                bloc_votes.filter("in_mob AND minor"),
                AGREEMENT_WINDOW_MICROS,
                MIN_AGREEMENTS,
            )
        )
    if dense_vote_counts["heavy"]:
        links = links.union(
            find_heavy_links(
                bloc_votes.filter("in_mob"),
                sum(dense_vote_counts.values()),
                AGREEMENT_WINDOW_MICROS,
                MIN_AGREEMENTS,
            )
        )
    return links


def detect_vote_rings(votes: DataFrame) -> DataFrame:
    votes = materialize(find_agreeing_votes(votes))
    accounts = materialize(assign_voting_blocs(votes))
    blocs = accounts.filter("user_id = bloc")
    links = materialize(build_bloc_links(votes, blocs))

    components = connected_components(
        links.selectExpr("bloc AS a", "anchor AS b")
    ).withColumnRenamed("node", "bloc")
    external_link_counts = (
        links.groupBy("bloc")
        .agg(F.sum("partners").alias("outside"))
        .join(components, "bloc")
    )
    linked_blocs = materialize(
        blocs.select("bloc", "accounts")
        .join(external_link_counts, "bloc", "left")
        .selectExpr(
            "*",
            "coalesce(component, bloc) AS ring_id",
            "accounts - 1 + coalesce(outside, 0) AS links",
        )
        .filter("links > 0")
    )
    with_ring_size = skew_safe_join(
        linked_blocs,
        linked_blocs.groupBy("ring_id").agg(F.sum("accounts").alias("ring_size")),
        ["ring_id"],
    )
    members = skew_safe_join(
        accounts.select("user_id", "bloc"), with_ring_size, ["bloc"], "inner"
    )
    return members.select("user_id", "ring_id", "ring_size", "links")


def vote_rings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster into rings the accounts that cast matching votes within an hour of each other on at least three groups."""
    return detect_vote_rings(Warehouse(spark, data_dir, settings.warehouse).read(VOTES))
