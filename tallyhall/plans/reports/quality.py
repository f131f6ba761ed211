"""Data quality checks for stored rows that reports would drop, miscount or assign to the wrong region."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from tallyhall.functions.clock import timestamp_literal
from tallyhall.functions.codes import CATEGORIES, REGIONS, primary_subtag
from tallyhall.functions.records import to_json_record
from tallyhall.operators.joins import skew_safe_join, union_by_name
from tallyhall.session import run_concurrently, materialize, materialize_keys
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.tables import (
    CHAT_GROUPS,
    GROUPS_REF,
    MEMBER_COUNTS,
    MESSAGES,
    USERS_REF,
    VOTES,
    ValuePartitioning,
    Table,
)
from tallyhall.sources.warehouse import Warehouse

MIN_POSTERS_FOR_LANGUAGE = 10

INTEGRITY_RULES = {
    MESSAGES: ("message_group", "message_user", "message_future"),
    VOTES: ("vote_group", "vote_range"),
    MEMBER_COUNTS: ("sample_group", "sample_conflict"),
    CHAT_GROUPS: ("group_names", "group_lang", "group_category"),
}
AUDIT_FINDINGS = Table(
    "audit_findings",
    "rule string, record string",
    key=("rule", "record"),
    layout=ValuePartitioning(
        "rule", tuple(rule for rules in INTEGRITY_RULES.values() for rule in rules)
    ),
)


def _find_violations(df: DataFrame, table: Table, **conditions: Column) -> DataFrame:
    violated_rules = array_compact(
        array(*(when(conditions[rule], rule) for rule in INTEGRITY_RULES[table]))
    )
    record = to_json_record(struct(*table.schema.names))
    return df.filter(greatest(*conditions.values())).select(
        explode(violated_rules).alias("rule"), record.alias("record")
    )


def audit_findings(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return each stored row that violates an integrity rule as JSON, once per violated `rule`.

    Orphaned foreign keys are computed first. They are usually few enough to broadcast even when the referenced
    tables are too large, which avoids shuffling the message log.
    """
    messages, votes, samples, groups = map(warehouse.read, INTEGRITY_RULES)
    posters = materialize(messages.select("group_id", "user_id").distinct())
    group_ids = union_by_name(
        *(
            df.selectExpr("group_id", "true AS no_group")
            for df in (posters, votes, samples)
        )
    )
    user_ids = posters.selectExpr("user_id", "true AS no_user")
    conflict_flags = samples.groupBy("group_id", "updated_date").agg(
        expr("min(amount) != max(amount) AS in_conflict")
    )
    orphan_group_ids, orphan_user_ids, conflicts = run_concurrently(
        warehouse.spark,
        lambda: materialize_keys(
            group_ids.distinct().join(groups, "group_id", "left_anti")
        ),
        lambda: materialize_keys(
            user_ids.distinct().join(warehouse.read(USERS_REF), "user_id", "left_anti")
        ),
        lambda: materialize_keys(conflict_flags.filter("in_conflict")),
    )
    return union_by_name(
        _find_violations(
            skew_safe_join(
                skew_safe_join(messages, orphan_group_ids, ["group_id"]),
                orphan_user_ids,
                ["user_id"],
            ),
            MESSAGES,
            message_group=col("no_group"),
            message_user=col("no_user"),
            message_future=col("message_date") > timestamp_literal(as_of),
        ),
        _find_violations(
            skew_safe_join(votes, orphan_group_ids, ["group_id"]),
            VOTES,
            vote_group=col("no_group"),
            vote_range=~col("vote").between(1, 5),
        ),
        _find_violations(
            skew_safe_join(
                skew_safe_join(samples, orphan_group_ids, ["group_id"]),
                conflicts,
                ["group_id", "updated_date"],
            ),
            MEMBER_COUNTS,
            sample_group=col("no_group"),
            sample_conflict=col("in_conflict"),
        ),
        _find_violations(
            groups.join(warehouse.read(GROUPS_REF), "group_id", "left"),
            CHAT_GROUPS,
            group_names=isnull("title") | isnull("username"),
            group_lang=isnull("lang") | ~col("lang").isin(*REGIONS),
            group_category=isnull("category") | ~col("category").isin(*CATEGORIES),
        ),
    )


def find_duplicate_handles(groups_ref: DataFrame) -> DataFrame:
    """Return groups that share a handle, ignoring case. `is_latest` marks the group most recently seen with it."""
    handles = groups_ref.filter("username IS NOT NULL").select(
        "group_id", lower("username").alias("handle"), "message_date"
    )
    duplicate_handles = (
        handles.groupBy("handle")
        .agg(
            count("*").alias("claimants"),
            expr("max_by(group_id, struct(message_date, ~group_id)) AS latest"),
        )
        .filter("claimants > 1")
    )
    return skew_safe_join(handles, duplicate_handles, ["handle"], "inner").selectExpr(
        "group_id", "handle", "claimants", "group_id = latest AS is_latest"
    )


def compare_poster_languages(
    messages: DataFrame, users_ref: DataFrame, groups: DataFrame
) -> DataFrame:
    """Compare the most common app language among each group's posters with the group's declared region."""
    language_code = lower(primary_subtag("tg_lang"))
    user_languages = users_ref.filter("tg_lang IS NOT NULL").select(
        "user_id",
        when(language_code.isin(*REGIONS), language_code)
        .otherwise("other")
        .alias("language"),
    )
    poster_languages = skew_safe_join(
        messages.select("group_id", "user_id").distinct(),
        user_languages,
        ["user_id"],
        "inner",
    )
    top_languages = (
        poster_languages.groupBy("group_id", "language")
        .count()
        .groupBy("group_id")
        .agg(
            F.sum("count").alias("posters"),
            expr("min(struct(-count, language)).language AS main_lang"),
            expr("max(count) / sum(count) AS main_share"),
        )
        .filter(col("posters") >= MIN_POSTERS_FOR_LANGUAGE)
    )
    group_languages = groups.select("group_id", "lang").join(top_languages, "group_id")
    return group_languages.selectExpr(
        "*", "(lang != main_lang AND main_share > 0.5) IS TRUE AS mismatch"
    )


def integrity_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the rows that violate an integrity rule, and return the checked and failed row counts per rule."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    warehouse.replace(AUDIT_FINDINGS, audit_findings(warehouse, settings.as_of))
    checked_counts = [
        warehouse.read(table)
        .groupBy()
        .count()
        .select(explode(lit(list(rules))).alias("rule"), "count")
        for table, rules in INTEGRITY_RULES.items()
    ]
    failed_counts = (
        warehouse.read(AUDIT_FINDINGS).groupBy("rule").agg(count("*").alias("failed"))
    )
    return (
        union_by_name(*checked_counts)
        .withColumnRenamed("count", "checked")
        .join(failed_counts, "rule", "left")
        .fillna(0)
    )


def username_collisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the groups that cannot be looked up by name because their stored handle is not unique."""
    return find_duplicate_handles(
        Warehouse(spark, data_dir, settings.warehouse).read(GROUPS_REF)
    )


def language_mismatch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag groups whose posters' majority language differs from the language of the group's region."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    return compare_poster_languages(
        *map(warehouse.read, (MESSAGES, USERS_REF, CHAT_GROUPS))
    )
