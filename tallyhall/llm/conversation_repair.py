"""Repair chat transcripts (`conv_id`, `turn`, `role`, `text`) so that user and assistant turns alternate.

The repair is the minimum-cost sequence of edits that keep a row, change its role, delete it or insert an empty turn;
see `edit_paths`. Blank rows and rows that duplicate an earlier role and text are always deleted.

Edits are planned on text digests, so full texts are shuffled only when the plan is applied. A conversation of up to
`ROWS_PER_CHUNK` rows is planned in a single task. A longer one has its duplicate rows pre-aggregated before any
shuffle, and is split into chunks of that size (the `piece` column). Each chunk is reduced to one small transition, and
the transitions are composed in a tree reduction, `FAN_IN` at a time. The optimal boundary states are propagated back
down the tree, and each chunk then reconstructs its own edits. Both strategies produce the same plan.

Rows are ordered by `turn` (nulls first), then by role and text prefix. Null text is treated as blank, a null role
matches none of `ROLES`, and rows with a null `conv_id` form one conversation. Texts are compared and kept in full,
whatever their length. Other columns are ignored, and empty input produces empty output.
"""

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import groupby, islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    inline,
    lag,
    left,
    lit,
    pandas_udf,
    posexplode,
    regexp_count,
    regexp_extract_all,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    upper,
    when,
)

from tallyhall.llm.corpus import text_or_empty
from tallyhall.llm.edit_paths import (
    CLOSING_SCRIPTS,
    OTHER_ROLE,
    START,
    UNUSABLE,
    EditCosts,
    Path,
    TransitionPowers,
    Transition,
    compose_transitions,
)
from tallyhall.operators.joins import skew_safe_join, union_by_name
from tallyhall.operators.ordered import look_back
from tallyhall.session import (
    broadcast_if_small,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
    get_row_count,
)

ROWS_PER_CHUNK = 2048
FAN_IN = 1024
DIGESTS_PER_BATCH = 10_000

ROLES = {"s": "system", "u": "user", "a": "assistant"}
VALID_ROLE_PAIRS = ("su", "ua", "au")
WHITESPACE = " \t\n\x0b\x0c\r"
SENTENCE_TERMINATORS = (".", "!", "?")

ROW_KEY = ["conv_id", "turn", "role", "digest"]
ROW_ORDER = ["turn", "role", "opening", "digest"]
MESSAGE_KEY = ["conv_id", "role", "digest"]
TEXT_FEATURE_COLUMNS = ("opening", "is_blank", "is_cut_off")
DEFECT_COLUMNS = ("blank", "duplicate", "truncated")


def plan_edits(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return the materialized edit plan: one row per distinct input row, with its `position` in the conversation.

    `blank`, `duplicate` and `truncated` count the row's copies by their first defect, and `illegal` counts the copies
    whose role may not follow the previous one. `script` encodes the edits up to the row's last copy, plus any trailing
    edits for the final row. Each edit is two characters: K (keep), R (change role), D (delete) or I (insert), then the
    initial of the resulting role. `cost` is the cost of these edits, and `new_turn` is the number of turns produced by
    the preceding rows' edits.
    """
    features_df = _extract_text_features(turns)
    long_conv_ids = materialize_with_count(
        features_df.groupBy("conv_id")
        .count()
        .where(col("count") > ROWS_PER_CHUNK)
        .drop("count")
    )
    plan = _plan_single_chunk(
        skew_safe_join(
            features_df, broadcast_if_small(long_conv_ids), ["conv_id"], "left_anti"
        ),
        costs,
    )
    if get_row_count(long_conv_ids):
        multi_chunk_plan = _plan_multi_chunk(
            skew_safe_join(
                features_df, broadcast_if_small(long_conv_ids), ["conv_id"], "left_semi"
            ),
            costs,
        )
        plan = plan.unionByName(multi_chunk_plan)
    unit_costs = {"R": costs.rerole, "D": costs.delete, "I": costs.insert}
    edit_costs = (
        regexp_count("script", lit(edit)).cast("bigint") * unit_cost
        for edit, unit_cost in unit_costs.items()
    )
    truncation_penalty = when(
        col("script").rlike("[KR]"), col("truncated") * costs.truncated
    ).otherwise(0)
    return materialize(
        plan.withColumn("cost", sum(edit_costs, truncation_penalty)).drop("symbol")
    )


def apply_edit_plan(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply the planned edits and return `conv_id`, `turn` (consecutive from 0), `role`, `text` and `edit`.

    A conversation whose rows are all deleted is absent from the output.
    """
    remaining_df = plan.where(_count_remaining_turns() > 0).select(
        *ROW_KEY, "new_turn", "script"
    )
    edits = regexp_extract_all("script", lit("[KRI]."), 0)
    edit = substring("step", 1, 1)
    role_initial = substring("step", 2, 1)
    new_role = coalesce(
        *(when(role_initial == letter, role) for letter, role in ROLES.items())
    )
    # A single aggregation both deduplicates the rows and joins each text to its edits.
    return (
        union_by_name(remaining_df, _add_row_key(turns))
        .groupBy(*ROW_KEY)
        .agg(
            *(
                first(name, ignorenulls=True).alias(name)
                for name in ("new_turn", "script", "text")
            )
        )
        .select("*", posexplode(edits).alias("offset", "step"))
        .select(
            "conv_id",
            expr("new_turn + offset AS turn"),
            when(edit == "K", col("role")).otherwise(new_role).alias("role"),
            when(edit == "I", "").otherwise(col("text")).alias("text"),
            edit.alias("edit"),
        )
    )


def build_repair_report(plan: DataFrame) -> DataFrame:
    """Summarize each `conv_id`: `gaps` in its turn numbers, defect counts, total `cost` and an `audit` of its edits."""
    sum_columns = [*DEFECT_COLUMNS, "illegal", "cost", "new_number"]

    def aggregate_by(df: DataFrame, *keys: Column | str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            *map(
                expr,
                (
                    "min(position) AS position",
                    "min(lowest) AS lowest",
                    "max(highest) AS highest",
                ),
            ),
            expr(
                "array_join(sort_array(collect_list(struct(position, audit))).audit, '') AS audit"
            ),
        )

    audit_df = plan.selectExpr(
        "*",
        "turn AS lowest",
        "turn AS highest",
        "regexp_replace(script, '(.).', '$1') AS audit",
    )
    conversations_df = aggregate_by(
        aggregate_by(audit_df, "conv_id", expr(f"position DIV {ROWS_PER_CHUNK}")),
        "conv_id",
    )
    gaps_expr = "try_cast(coalesce(CAST(highest AS DECIMAL(20)) - lowest + 1 - new_number, 0) AS BIGINT) AS gaps"
    return conversations_df.selectExpr(
        "conv_id", gaps_expr, *DEFECT_COLUMNS, "illegal", "cost", "audit"
    )


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Return the `sha256` of the role:text lines of each `conv_id` in the output of `apply_edit_plan`.

    SHA-256 cannot be computed in parallel, so each conversation is streamed through one task without being buffered.
    """

    def iter_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        lines = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for conv_id, conv_lines in groupby(lines, lambda row: row[0]):
            digest = hashlib.sha256()
            for _, line in conv_lines:
                digest.update(line)
            yield {"conv_id": conv_id, "sha256": digest.hexdigest()}

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        schema = pa.schema({"conv_id": pa.int64(), "sha256": pa.string()})
        while rows := list(islice(digests, DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn")
        .selectExpr(
            "conv_id",
            r"binary(concat(IF(turn > 0, '\n', ''), role, ':', text)) AS line",
        )
        .mapInArrow(hash_partition, "conv_id bigint, sha256 string")
    )


def _add_row_key(turns: DataFrame) -> DataFrame:
    id_columns = [col(name).cast("bigint") for name in ("conv_id", "turn")]
    normalized_df = turns.select(
        *id_columns, text_or_empty("role").alias("role"), text_or_empty()
    )
    return normalized_df.withColumn("digest", unhex(sha2("text", 256)))


def _extract_text_features(turns: DataFrame) -> DataFrame:
    """Return each row's key and `TEXT_FEATURE_COLUMNS`, so that planning does not need the full text."""
    last_char = right(rtrim("text", lit(WHITESPACE)), lit(1))
    features = (
        left("text", lit(16)),
        last_char == "",
        ~last_char.isin(*SENTENCE_TERMINATORS),
    )
    return _add_row_key(turns).select(
        *ROW_KEY,
        *(
            feature.alias(name)
            for name, feature in zip(TEXT_FEATURE_COLUMNS, features, strict=True)
        ),
    )


def _merged(features_df: DataFrame) -> DataFrame:
    return features_df.groupBy(*ROW_KEY, *TEXT_FEATURE_COLUMNS).agg(
        count("*").alias("copies")
    )


def _lag_expressions() -> dict[str, Column]:
    """Return the expressions to read from the previous row, keyed by output column name."""
    return {"initial_before": left("role", lit(1)), "turn_before": col("turn")}


def _count_remaining_turns() -> Column:
    return regexp_count("script", lit("[KRI]"))


def _plan_single_chunk(features_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Plan conversations that fit into one chunk. All steps share a single shuffle."""
    conv_window = Window.partitionBy("conv_id").orderBy(*ROW_ORDER)
    ordered_df = _merged(features_df.repartition("conv_id")).select(
        "*",
        (row_number().over(conv_window).cast("bigint") - 1).alias("position"),
        *(
            lag(value).over(conv_window).alias(name)
            for name, value in _lag_expressions().items()
        ),
        (row_number().over(Window.partitionBy(*MESSAGE_KEY).orderBy("turn")) > 1).alias(
            "is_repeat"
        ),
    )
    scripts_df = _explode_chunks(
        _group_into_chunks(ordered_df),
        _make_memoized_udf(_single_chunk_scripts, "array<string>", costs)("symbols"),
    )
    cumulative_window = (
        Window.partitionBy("conv_id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return scripts_df.withColumn(
        "new_turn",
        F.sum(_count_remaining_turns()).over(cumulative_window)
        - _count_remaining_turns(),
    )


def _plan_multi_chunk(features_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Plan conversations of any length, distributing each across as many tasks as needed."""
    distinct_df = materialize(_merged(features_df))
    ordered_df = look_back(
        distinct_df, ["conv_id"], ROW_ORDER, {"position": lit(1)}, _lag_expressions()
    )
    first_turns_df = distinct_df.groupBy(*MESSAGE_KEY).agg(
        F.min(struct("turn")).alias("first"), count("*").alias("uses")
    )
    is_repeat = expr("first IS NOT NULL AND NOT first.turn <=> turn")
    flagged_df = skew_safe_join(
        ordered_df, first_turns_df.where("uses > 1"), MESSAGE_KEY
    ).withColumn("is_repeat", is_repeat)
    chunks_df, metrics = materialize_with_metrics(
        _group_into_chunks(flagged_df), last_piece=F.max("piece")
    )

    summaries = chunks_df.select(
        "conv_id",
        "piece",
        _make_memoized_udf(_summarize_chunk, "string", costs)("symbols").alias(
            "summary"
        ),
    )
    states_df = _compute_chunk_states(summaries, metrics["last_piece"], costs)
    scripts = _make_memoized_udf(_scripts, "array<string>", costs)("symbols", "leg")
    scripts_df = materialize(
        _explode_chunks(
            skew_safe_join(chunks_df, states_df, ["conv_id", "piece"], "inner"), scripts
        )
    )
    return look_back(
        scripts_df,
        ["conv_id"],
        ["position"],
        sums={"new_turn": _count_remaining_turns()},
    )


def _compute_chunk_states(
    summaries: DataFrame, max_chunk_index: int, costs: EditCosts
) -> DataFrame:
    """Return each chunk's entry and exit states (`leg`) on the optimal path, recursing on groups of `FAN_IN` chunks."""
    groups_df = (
        summaries.groupBy("conv_id", expr(f"int(piece DIV {FAN_IN}) AS parent"))
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(piece, summary))).summary, ';') AS summaries"
            )
        )
        .withColumnRenamed("parent", "piece")
    )
    if max_chunk_index < FAN_IN:
        best_path = _make_memoized_udf(_trace_full_path, "array<string>", costs)(
            "summaries"
        )
    else:
        groups_df = materialize(
            groups_df.withColumn(
                "summary",
                _make_memoized_udf(_merge_summaries, "string", costs)("summaries"),
            )
        )
        parent_states_df = _compute_chunk_states(
            groups_df.drop("summaries"), max_chunk_index // FAN_IN, costs
        )
        groups_df = skew_safe_join(
            groups_df, parent_states_df, ["conv_id", "piece"], "inner"
        )
        best_path = _make_memoized_udf(_trace_subpath, "array<string>", costs)(
            "summaries", "leg"
        )
    states_df = groups_df.select(
        "conv_id", "piece", posexplode(best_path).alias("child", "leg")
    )
    return states_df.selectExpr("conv_id", f"piece * {FAN_IN} + child AS piece", "leg")


def _group_into_chunks(ordered_df: DataFrame) -> DataFrame:
    flagged_df = _flag_defects(ordered_df)
    return (
        flagged_df.groupBy(
            "conv_id", expr(f"int(position DIV {ROWS_PER_CHUNK}) AS piece")
        )
        .agg(
            sort_array(collect_list(struct(*flagged_df.drop("conv_id").columns))).alias(
                "rows"
            )
        )
        .withColumn("symbols", array_join("rows.symbol", " "))
    )


def _explode_chunks(chunks_df: DataFrame, scripts: Column) -> DataFrame:
    zipped_df = chunks_df.withColumn("script", scripts).select(
        "conv_id", inline(arrays_zip("rows", "script"))
    )
    return zipped_df.select("conv_id", "rows.*", "script")


def _flag_defects(ordered_df: DataFrame) -> DataFrame:
    """Count the defects of deduplicated rows that have the lag columns. `symbol` ends with the row's copy count."""
    role_initial = left("role", lit(1))
    copies = col("copies")
    is_usable = ~col("is_blank") & ~col("is_repeat")
    role_code = when(role_initial.isin(*ROLES), role_initial).otherwise(OTHER_ROLE)
    symbol = (
        when(~is_usable, UNUSABLE)
        .when(col("is_cut_off"), upper(role_code))
        .otherwise(role_code)
    )
    is_illegal = (
        ~concat("initial_before", role_initial).isin(*VALID_ROLE_PAIRS)
    ).eqNullSafe(True)
    return ordered_df.select(
        "position",
        *ROW_KEY,
        concat(symbol, copies.cast("string")).alias("symbol"),
        when(col("is_blank"), copies).otherwise(0).alias("blank"),
        when(col("is_blank"), 0)
        .otherwise(copies - is_usable.cast("int"))
        .alias("duplicate"),
        (is_usable & col("is_cut_off")).cast("bigint").alias("truncated"),
        (copies - 1 + is_illegal.cast("int")).alias("illegal"),
        expr("int(NOT turn <=> turn_before) AS new_number"),
    )


def _make_memoized_udf(
    func: Callable, return_type: str, costs: EditCosts
) -> Callable[..., Column]:
    """Wrap `func` in a pandas UDF that is memoized per batch, since most conversations follow a few patterns."""

    @pandas_udf(return_type)
    def memoized_udf(*columns: pd.Series) -> pd.Series:
        return pd.Series(
            map(cache(partial(func, TransitionPowers(costs))), *columns), dtype=object
        )

    # Mark the UDF nondeterministic so that the optimizer does not evaluate it again in a filter.
    return memoized_udf.asNondeterministic()


def _build_transition(powers: TransitionPowers, symbols: str) -> Transition:
    """Build a chunk's transition, treating every copy of a row after the first as a duplicate."""
    return powers.over(
        pair
        for row in symbols.split()
        for pair in ((row[0], 1), (UNUSABLE, int(row[1:]) - 1))
    )


def _serialize_transition(transition: Transition) -> str:
    return json.dumps(
        [(*states, path.cost, path.order) for states, path in transition.paths.items()]
    )


def _compose_summaries(summaries: str) -> Transition:
    """Compose consecutive chunk summaries. Unrolling the result gives each chunk's entry and exit state digits."""
    transitions = [
        Transition(
            {
                (entry_state, exit_state): Path(
                    cost, order, f" {entry_state}{exit_state}"
                )
                for entry_state, exit_state, cost, order in json.loads(summary)
            }
        )
        for summary in summaries.split(";")
    ]
    return compose_transitions(transitions)


def _summarize_chunk(powers: TransitionPowers, symbols: str) -> str:
    return _serialize_transition(_build_transition(powers, symbols))


def _merge_summaries(powers: TransitionPowers, summaries: str) -> str:
    return _serialize_transition(_compose_summaries(summaries))


def _trace_full_path(powers: TransitionPowers, summaries: str) -> list[str]:
    """Return the entry and exit states of each chunk in a conversation. A trailing '.' marks the last chunk."""
    return f"{_compose_summaries(summaries).then(powers.closing()).unroll(START, START)}.".split()


def _trace_subpath(powers: TransitionPowers, summaries: str, leg: str) -> list[str]:
    """Return the entry and exit states of each child chunk, given the parent's states in `leg`."""
    return f"{_compose_summaries(summaries).unroll(int(leg[0]), int(leg[1]))}{leg[2:]}".split()


def _scripts(powers: TransitionPowers, symbols: str, leg: str) -> list[str]:
    return _split_script_by_row(_build_transition(powers, symbols), symbols, leg)


def _split_script_by_row(transition: Transition, symbols: str, leg: str) -> list[str]:
    """Split a chunk's edit script after the last copy of each row."""
    chunk_script = transition.unroll(int(leg[0]), int(leg[1]))
    row_scripts = []
    offset = 0
    for row in symbols.split():
        row_scripts.append(
            re.compile(f"(?:(?:I.)*+[KRD].){{{row[1:]}}}+").match(chunk_script, offset)[
                0
            ]
        )
        offset += len(row_scripts[-1])
    if leg.endswith("."):
        row_scripts[-1] += CLOSING_SCRIPTS[int(leg[1])]
    return row_scripts


def _single_chunk_scripts(powers: TransitionPowers, symbols: str) -> list[str]:
    """Return the per-row edit scripts of a conversation that fits into one chunk."""
    transition = _build_transition(powers, symbols)
    return _split_script_by_row(
        transition,
        symbols,
        f"{START}{transition.then(powers.closing()).paths[START, START].choice}.",
    )
