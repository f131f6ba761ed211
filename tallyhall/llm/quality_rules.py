"""Rule-based quality filtering with a statistical bound on the false rejection rate.

Two fixed base rules reject very short or highly repetitive texts. Cutoffs for the other rules are calibrated per
stratum on a labelled holdout set. The implementation uses only DataFrame and SQL functions.

The bound: n good holdout documents partition the space of good documents into equally likely blocks (Tukey's
statistically equivalent blocks), and a cutoff that rejects k of them removes at most k + 1 blocks. The probability
that b blocks cover more than a fraction `risk` is exactly P(Binomial(n, risk) < b). The largest b that keeps this below
the significance level is allocated to the rules round-robin, and the level is split across strata (Bonferroni).
Any looser cutoff also satisfies the bound, so selecting among certified cutoffs needs no further correction.

Each stratum is certified using only its own labels. If they yield no cutoff for a rule, the stratum may fall back to
one that rejects none of its good documents. If its labels certify the rule, the fallback is the strictest such cutoff
found anywhere, and the bound still holds. If there are too few labels, the fallback is the cutoff pooled over all
strata, provided that the stratum's good documents pass all pooled cutoffs. The stratum then reports the wider bound
that its labels support.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    desc,
    exp,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lead,
    least,
    length,
    lit,
    log,
    map_from_entries,
    map_keys,
    max_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    when,
)

from tallyhall.llm.corpus import (
    get_binary_labels,
    text_hash,
    select_texts,
    anti_join_documents,
)
from tallyhall.operators.joins import skew_safe_join
from tallyhall.session import materialize, materialize_keys

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Each rule computes a ratio between 0 and 1, and rejects texts whose ratio exceeds its cutoff.
# Order matters: a holdout too small to certify every rule certifies the earliest ones.
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "short_words": "n_words / word_chars",
    "long_words": "1 - n_words / word_chars",
}
CUTOFF_STEPS = 1000


@dataclass(frozen=True)
class RiskControl:
    """Settings for cutoff calibration.

    With the given `confidence`, no stratum rejects more than `risk` of its good documents that pass the base rules.
    Within that bound, one false rejection is worth catching `false_rejection_cost` more bad documents. With `borrow`,
    a stratum with too few labels to certify a rule may fall back to the pooled cutoff and report a wider bound.
    """

    risk: float = 0.05
    confidence: float = 0.95
    false_rejection_cost: float = 20.0
    borrow: bool = True

    def __post_init__(self) -> None:
        if not (0 < self.risk < 1 and 0 < self.confidence < 1):
            raise ValueError(
                f"risk and confidence must lie strictly between 0 and 1: {self}"
            )


def compute_text_metrics(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `stratum`, the counts used by the rules, and `base_failed`.

    `word_chars` counts code points in words. `n_lines` counts lines containing a word, and `n_dup_lines` those that
    duplicate an earlier line. `n_repeat_words` counts words covered by a trigram that occurs more than once. Null or
    empty texts have all counts 0 and fail the base rules. Long texts are not truncated.
    """
    tokenized = select_texts(
        docs, text_hash(), col(stratum_col).cast("string").alias("stratum")
    ).withColumns(
        {
            "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    # Sorting makes equal trigrams adjacent, so the cost is O(n log n) even for long, repetitive texts.
    trigrams = """sort_array(transform(
        slice(words, 3, size(words)), (third, at) -> struct(xxhash64(words[at], words[at + 1], third) AS gram, at)))"""
    repeated = "filter(windows, (it, i) -> it.gram = get(windows, i - 1).gram OR it.gram = get(windows, i + 1).gram)"
    covered_positions = f"array_distinct(flatten(transform({repeated}, it -> array(it.at, it.at + 1, it.at + 2))))"
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(expr(covered_positions)),
    }
    return (
        tokenized.withColumn("windows", expr(trigrams))
        .select(
            "doc_id",
            "text_hash",
            "stratum",
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
        .withColumn("base_failed", expr(BASE_FAILURE_CONDITION))
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Return each `stratum` with its `good_documents` holdout count, `cutoffs` map (rule to ratio) and `risk_bound`.

    `labels.quality` is 1 for good and 0 for bad documents; duplicate texts count once. A rule gets a cutoff only if the
    benefit covers the false rejection cost. Null is a regular stratum. An unlabelled stratum that falls back to pooled
    cutoffs has a bound of 1.
    """
    labelled = metrics.filter(~col("base_failed")).join(
        get_binary_labels(labels, "quality"), "doc_id"
    )
    levels = (
        ceil(expr(ratio) * CUTOFF_STEPS).alias(rule) for rule, ratio in RULES.items()
    )
    stratum_key = "struct(false AS pooled, stratum AS name)"
    pooled_key = "struct(true AS pooled, string(NULL) AS name)"
    group_key = expr(f"explode(array({stratum_key}, {pooled_key})) AS family")
    holdout = materialize(
        labelled.drop("doc_id").distinct().select(group_key, "label", *levels)
    )
    max_levels = struct(*(F.max(rule).alias(rule) for rule in RULES)).alias(
        "worst_good"
    )
    group_stats = materialize_keys(
        holdout.filter("label = 1")
        .groupBy("family")
        .agg(F.count("*").alias("n"), max_levels)
    )

    alpha = (1 - control.confidence) / max(
        group_stats.filter("NOT family.pooled").count(), 1
    )
    group_sizes = group_stats.selectExpr("family", "n AS good_documents")
    block_budgets = materialize_keys(
        add_certified_blocks(group_sizes, control.risk, alpha)
    )
    candidates = skew_safe_join(holdout, group_stats, ["family"], "inner")
    best_cutoffs = materialize_keys(
        _select_best_cutoffs(candidates, block_budgets, control.false_rejection_cost)
    )

    strata = (
        metrics.select("stratum").distinct().withColumn("family", expr(stratum_key))
    )
    stack_args = ", ".join(
        f"'{rule}', {rank}, coalesce(worst_good.{rule}, 0)"
        for rank, rule in enumerate(RULES, 1)
    )
    stratum_rules = (
        strata.join(group_stats, "family", "left")
        .join(block_budgets, "family", "left")
        .fillna(0, ["good_documents", "blocks"])
        .selectExpr("*", f"stack({len(RULES)}, {stack_args}) AS (rule, turn, worst)")
    )
    resolved = _fill_missing_cutoffs(
        stratum_rules.join(best_cutoffs, ["family", "rule"], "left"),
        best_cutoffs,
        control.borrow,
    )
    entries = collect_list(when(isnotnull("cutoff"), struct("rule", "cutoff")))
    is_certified = expr("every(cutoff IS NULL OR turn <= blocks)")
    return (
        resolved.groupBy("stratum", "good_documents")
        .agg(
            map_from_entries(sort_array(entries)).alias("cutoffs"),
            is_certified.alias("certified"),
        )
        .withColumn(
            "risk_bound",
            when(col("certified"), control.risk).otherwise(
                _min_certifiable_risk(alpha)
            ),
        )
        .drop("certified")
    )


def add_certified_blocks(holdouts: DataFrame, risk: float, alpha: float) -> DataFrame:
    """Add `blocks`, the largest b with P(Binomial(`good_documents`, `risk`) < b) <= `alpha`. Rows must be distinct."""
    trials, k = col("good_documents"), col("k")
    # Truncate the tails: the probability mass further from the mean is below double precision.
    mean = trials * risk
    margin = 10 * sqrt(trials * risk) + 20
    support = sequence(
        greatest(floor(mean - margin), lit(0)), least(ceil(mean + margin), trials)
    )
    log_ratio = when(k > 0, log((trials - k + 1) / k * (risk / (1 - risk)))).otherwise(
        0.0
    )
    full_window = Window.partitionBy(*holdouts.columns)
    cumulative_window = full_window.orderBy("k")
    return (
        holdouts.withColumn("k", explode(support))
        .withColumn("log_mass", F.sum(log_ratio).over(cumulative_window))
        .withColumn("mass", exp(col("log_mass") - F.max("log_mass").over(full_window)))
        .withColumn(
            "at_most_k",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(full_window),
        )
        .filter(col("at_most_k") > alpha)
        .groupBy(*holdouts.columns)
        .agg(F.min("k").alias("blocks"))
    )


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add the `kept` flag and `failed_rules`, which is populated only for texts that pass the base rules.

    A ratio equal to its cutoff passes. `calibrated_rules` lists the rules with a cutoff in the text's stratum; if it is
    empty, only the base rules were applied. `risk_bound` bounds the false rejection rate of those rules in the stratum.
    """
    failures = ", ".join(
        f"IF({ratio} > cutoffs['{rule}'], '{rule}', NULL)"
        for rule, ratio in RULES.items()
    )
    return (
        skew_safe_join(
            metrics,
            materialize_keys(cutoffs.select("stratum", "cutoffs", "risk_bound")),
            ["stratum"],
        )
        .withColumn(
            "failed_rules",
            expr(f"IF(base_failed, array(), array_compact(array({failures})))"),
        )
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
        .withColumn("calibrated_rules", coalesce(map_keys("cutoffs"), array()))
        .drop("cutoffs")
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    control: RiskControl = RiskControl(),
) -> DataFrame:
    """Compute text metrics once, calibrate cutoffs on the labelled rows and apply them to every row.

    Duplicate rows get the same result, extra columns are ignored, and empty input produces empty output.
    """
    metrics = materialize(compute_text_metrics(docs, stratum_col))
    return apply_cutoffs(metrics, calibrate_cutoffs(metrics, labels, control))


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    control: RiskControl = RiskControl(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together.
    """
    return anti_join_documents(
        docs, evaluate_quality(docs, labels, stratum_col, control).filter(~col("kept"))
    )


def _select_best_cutoffs(
    holdout: DataFrame, block_budgets: DataFrame, false_rejection_cost: float
) -> DataFrame:
    """Select each rule's certified cutoff with the highest gain, placed midway between two adjacent observed levels.

    Bad documents that some rule catches with no false rejections add no gain, so they cannot justify a false rejection
    by another rule.
    """
    is_hard_negative = expr(
        " AND ".join(["label = 0", *(f"{rule} <= worst_good.{rule}" for rule in RULES)])
    )
    rejection_gain = when(is_hard_negative, 1.0).otherwise(
        -false_rejection_cost * col("label")
    )
    level_desc_window = Window.partitionBy("family", "rule").orderBy(desc("level"))
    totals = {
        "good_lost": F.sum("label"),
        "bad_caught": F.sum(1 - col("label")),
        "gain": F.sum("worth"),
    }
    candidates = (
        holdout.withColumn("worth", rejection_gain)
        .unpivot(["family", "label", "worth"], list(RULES), "rule", "level")
        .groupBy("family", "rule", "level")
        .agg(*(total.alias(name) for name, total in totals.items()))
        .withColumns({name: F.sum(name).over(level_desc_window) for name in totals})
        .withColumn(
            "cutoff",
            (col("level") - 1 + lead("level").over(level_desc_window))
            / (2 * CUTOFF_STEPS),
        )
    )
    # The round-robin order is fixed independently of the data, and the per-rule allocations sum to `blocks`.
    rule_rank = array_position(lit(list(RULES)), col("rule"))
    return (
        candidates.join(block_budgets, "family")
        .filter(col("good_lost") * len(RULES) + rule_rank <= col("blocks"))
        .filter("bad_caught > 0 AND gain >= 0 AND cutoff IS NOT NULL")
        .groupBy("family", "rule")
        .agg(
            max_by("cutoff", expr("struct(gain, -good_lost, bad_caught)")).alias(
                "cutoff"
            )
        )
    )


def _fill_missing_cutoffs(
    rules: DataFrame, best_cutoffs: DataFrame, allow_uncertified: bool
) -> DataFrame:
    """Fill a null `cutoff` from `best_cutoffs`, unless the fallback is below `worst`, the good documents' max level."""
    # Small enough to broadcast: one row per rule, and cutoffs lie on a fixed grid.
    fallbacks = best_cutoffs.groupBy("rule").agg(
        collect_set("cutoff").alias("anywhere"),
        expr("max(IF(family.pooled, cutoff, NULL)) AS pooled"),
    )
    strictest = expr(f"array_min(filter(anywhere, it -> it >= worst / {CUTOFF_STEPS}))")
    passes_pooled = expr(
        f"every((pooled < worst / {CUTOFF_STEPS}) IS NOT TRUE) OVER (PARTITION BY stratum)"
    )
    fallback = when(expr("turn <= blocks"), strictest).when(
        passes_pooled & allow_uncertified, col("pooled")
    )
    return rules.join(broadcast(fallbacks), "rule", "left").withColumn(
        "cutoff", coalesce("cutoff", fallback)
    )


def _min_certifiable_risk(alpha: float) -> Column:
    """Return the minimum risk, rounded up to the grid, at which `good_documents` certifies one block per rule."""
    risk = f"(step / {CUTOFF_STEPS})"
    binom_coeff = "1D"
    terms = []
    for k in range(len(RULES)):
        terms.append(
            f"{binom_coeff} * pow({risk}, {k}) * pow(1 - {risk}, greatest(good_documents - {k}, 0))"
        )
        binom_coeff += f" * (good_documents - {k}) / {k + 1}"
    valid_steps = (
        f"filter(sequence(1, {CUTOFF_STEPS}), step -> {' + '.join(terms)} <= {alpha}D)"
    )
    return expr(f"coalesce(array_min({valid_steps}) / {CUTOFF_STEPS}, 1D)")
