"""Tests that text metrics are exact and calibrated cutoffs satisfy the false rejection bound."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tallyhall.llm.quality_rules import (
    RULES,
    RiskControl,
    apply_cutoffs,
    calibrate_cutoffs,
    add_certified_blocks,
    drop_low_quality,
    evaluate_quality,
    compute_text_metrics,
)
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    generate_words,
    collect_records,
    reference_split_words,
)
from tests.support import make_df, collect_sorted_rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text: str | None) -> tuple:
    words = reference_split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if reference_split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_text_with_symbols(seed: int, n_symbols: int) -> str:
    return " ".join(
        word + "#" * (index < n_symbols)
        for index, word in enumerate(generate_words(seed, 80))
    )


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(3)
    distinct_words = [f"w{i}" for i in range(60)]
    fragments = ["a", "A", "b", "é#", "<🌱>", " ", " ", " ", "\n", "\n", "\r\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    texts += [" ".join(distinct_words[:count]) for count in (49, 50)] + [
        "a a a",
        "a a a a",
    ]
    texts += [
        " ".join(distinct_words[:15] + distinct_words[:count]) for count in (44, 45)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    metrics = compute_text_metrics(documents(spark, rows))
    assert Counter(collect_sorted_rows(metrics, "doc_id", *METRIC_COLUMNS)) == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )


def test_certified_blocks_match_exact_binomial_tail(spark):
    def compute_exact_blocks(trials: int) -> int:
        blocks, tail = 0, Fraction(0)
        while (
            tail := tail
            + Fraction(math.comb(trials, blocks) * 19 ** (trials - blocks), 20**trials)
        ) <= 0.0125:
            blocks += 1
        return blocks

    sizes = [0, 1, 85, 86, 300, 5000]
    holdouts = make_df(spark, "good_documents bigint", [(size,) for size in sizes])
    assert collect_sorted_rows(add_certified_blocks(holdouts, 0.05, 0.0125)) == [
        (size, compute_exact_blocks(size)) for size in sizes
    ]


def test_strictest_cutoffs_satisfy_risk_bound_in_every_stratum(spark):
    # Good and bad documents share a distribution and false rejections cost nothing, so only the risk bound limits the cutoffs.
    rng = np.random.default_rng(0)
    n_strata = 30
    scale = 1_000_000
    rows = [
        (n, n, str(n % n_strata), *rng.integers(scale, size=4).tolist())
        for n in range(n_strata * 2000)
    ]
    columns_ddl = (
        "n_symbols bigint, n_capitals bigint, n_dup_lines bigint, n_repeat_words bigint"
    )
    metrics = make_df(
        spark, f"doc_id bigint, text_hash bigint, stratum string, {columns_ddl}", rows
    ).selectExpr(
        "*",
        *(f"{scale} AS {name}" for name in ("n_words", "word_chars", "n_lines")),
        "false AS base_failed",
    )
    labels = metrics.selectExpr(
        "doc_id", f"int(doc_id DIV {n_strata} % 4 > 0) AS quality"
    )
    calibrated = collect_records(
        calibrate_cutoffs(metrics, labels, RiskControl(false_rejection_cost=0))
    )
    true_risks = [
        1 - math.prod(cutoff for _, cutoff in row["cutoffs"]) for row in calibrated
    ]
    assert len(true_risks) == n_strata
    assert max(true_risks) <= 0.05
    assert np.mean(true_risks) > 0.01


def test_cutoffs_are_calibrated_per_stratum(spark):
    # Symbols are normal in code. Strata with no negative labels, or no labels at all, borrow a cutoff.
    doc_specs = (
        [("prose", 0, 1)] * 320
        + [("prose", 30, 0)] * 20
        + [("code", 30, 1)] * 320
        + [("code", 80, 0)] * 20
    )
    doc_specs += [("small", 0, 1)] * 150 + [(None, 0, 1)] * 150 + [("small", 30, 0)] * 5
    probe_specs = [
        ("prose", 30),
        ("prose", 3),
        ("code", 30),
        ("code", 80),
        (None, 30),
        ("new", 80),
        ("new", 30),
    ]
    rows = [
        (n, generate_text_with_symbols(n, n_symbols), lang)
        for n, (lang, n_symbols, *_) in enumerate(doc_specs + probe_specs)
    ]
    edge_case_labels = [
        (None, 1, 0),
        (len(doc_specs), None, None),
        (len(doc_specs) + 1, 0, 0),
        (len(doc_specs) + 1, 1, 0),
        (0, 1, 0),
    ]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, quality, 0) for n, (_, _, quality) in enumerate(doc_specs)]
        + edge_case_labels,
    )

    results = collect_by_doc_id(evaluate_quality(documents(spark, rows), labels))
    assert [results[n]["kept"] for n in range(len(doc_specs))] == [
        bool(quality) for _, _, quality in doc_specs
    ]
    assert [results[n]["kept"] for n in range(len(doc_specs), len(rows))] == [
        False,
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    assert "symbols" in results[len(doc_specs)]["failed_rules"]
    assert {
        rule for row in results.values() for rule in row["failed_rules"]
    } <= RULES.keys()


def test_small_stratum_applies_and_reports_only_certified_cutoffs(spark):
    doc_specs = (
        [("large", 0, 1)] * 300
        + [("small", 0, 1)] * 120
        + [("small", 30, 0)] * 5
        + [("unlabelled", 30, None)]
    )
    rows = [
        (n, generate_text_with_symbols(n, n_symbols), lang)
        for n, (lang, n_symbols, _) in enumerate(doc_specs)
    ]
    labels = [(n, quality, 0) for n, (_, _, quality) in enumerate(doc_specs)]
    docs = documents(
        spark, [*rows, (-1, generate_text_with_symbols(-1, 0).upper(), "small")]
    )
    control = RiskControl(borrow=False)
    results = collect_by_doc_id(
        evaluate_quality(
            docs, make_df(spark, LABELS_SCHEMA, [*labels, (-1, 0, 0)]), control=control
        )
    )
    assert {n for n, row in results.items() if not row["kept"]} == {
        -1,
        *range(420, 425),
    }
    # 120 good documents certify two blocks, so at most two rules can have a cutoff.
    assert results[420]["calibrated_rules"] == ["capitals", "symbols"]
    assert results[425]["calibrated_rules"] == []
    assert {row["risk_bound"] for row in results.values()} == {0.05}


@pytest.mark.parametrize("good", [5, 299, 300])
def test_keeps_good_texts_that_resemble_bad_texts_in_other_strata(spark, good):
    # A cutoff pooled over all strata would reject five good texts in order to catch this many bad ones.
    doc_specs = (
        [("plain", 0, 1)] * 1500
        + [("plain", 30, 0)] * 200
        + [("rare", 60, 1)] * good
        + [("rare", 40, None)] * 100
    )
    docs = documents(
        spark,
        [
            (n, generate_text_with_symbols(n, n_symbols), lang)
            for n, (lang, n_symbols, _) in enumerate(doc_specs)
        ],
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, quality, 0) for n, (_, _, quality) in enumerate(doc_specs)],
    )
    results = collect_by_doc_id(evaluate_quality(docs, labels))
    assert [results[n]["kept"] for n in range(len(doc_specs))] == [
        quality != 0 for _, _, quality in doc_specs
    ]


def reference_cutoffs(
    holdout: list[tuple[np.ndarray, int]], alpha: float
) -> tuple[dict[int, float], int]:
    """Return the cutoffs by rule index and the certified block count for a holdout set of (levels, label) pairs."""
    good_levels = [levels for levels, label in holdout if label]
    blocks = max(
        b for b in range(40) if binomial_prob_below(b, len(good_levels), 0.05) <= alpha
    )
    hard_negatives = [
        levels
        for levels, label in holdout
        if good_levels and not label and (levels <= np.max(good_levels, axis=0)).all()
    ]
    cutoffs = {}
    for rule in range(len(RULES)):
        distinct_levels = sorted({levels[rule] for levels, _ in holdout})
        candidates = []
        for prev_level, level in zip(
            distinct_levels, distinct_levels[1:], strict=False
        ):
            good_rejected, bad_rejected = (
                sum(
                    levels[rule] >= level and label == target
                    for levels, label in holdout
                )
                for target in (1, 0)
            )
            gain = (
                sum(levels[rule] >= level for levels in hard_negatives)
                - 2 * good_rejected
            )
            if (
                bad_rejected
                and gain >= 0
                and good_rejected * len(RULES) + rule + 1 <= blocks
            ):
                candidates.append(
                    (
                        gain,
                        -good_rejected,
                        bad_rejected,
                        (level - 1 + prev_level) / 2000,
                    )
                )
        cutoffs |= {rule: max(candidates)[-1]} if candidates else {}
    return cutoffs, blocks


def binomial_prob_below(count: int, trials: int, risk: float) -> float:
    return sum(
        math.comb(trials, k) * risk**k * (1 - risk) ** (trials - k)
        for k in range(min(count, trials + 1))
    )


def test_cutoffs_risk_bounds_and_decisions_match_brute_force(spark):
    rng = np.random.default_rng(5)
    sizes = {"a": 700, "b": 260, "c": 150, "d": 40, "e": 4, "none": 30}
    strata = np.repeat(list(sizes), list(sizes.values()))
    labels = np.where(
        strata == "none", -1, (rng.random(len(strata)) < 0.8) | (strata == "c")
    )
    scales = np.where(strata == "d", 60, 20) * np.where(labels == 1, 1, 3)
    counts = (rng.random((len(strata), 4)) * scales[:, None]).astype(int) + np.outer(
        strata == "b", [0, 25, 0, 0]
    )
    ratios = np.column_stack(
        [counts / 1024, np.ones(len(strata)), np.zeros(len(strata))]
    )
    levels, alpha = np.ceil(ratios * 1000), 0.05 / 5

    def calibrate_subset(mask: np.ndarray) -> tuple[dict[int, float], int]:
        return reference_cutoffs(
            [(levels[n], labels[n]) for n in np.flatnonzero(mask & (labels >= 0))],
            alpha,
        )

    by_stratum = {name: calibrate_subset(strata == name) for name in sizes}
    pooled = calibrate_subset(strata != "")[0]
    expected = {}
    for name, (stratum_cutoffs, blocks) in by_stratum.items():
        good_levels, cutoffs = levels[(strata == name) & (labels == 1)], dict(
            stratum_cutoffs
        )
        passes_pooled = all(
            (good_levels[:, rule] / 1000 <= cutoff).all()
            for rule, cutoff in pooled.items()
        )
        for rule in set(range(len(RULES))) - stratum_cutoffs.keys():
            fallbacks = (
                [pooled, *(other for other, _ in by_stratum.values())]
                if rule < blocks
                else [pooled] * passes_pooled
            )
            safe_cutoffs = [
                other[rule]
                for other in fallbacks
                if rule in other and (good_levels[:, rule] / 1000 <= other[rule]).all()
            ]
            cutoffs |= {rule: min(safe_cutoffs)} if safe_cutoffs else {}
        relaxed_bound = next(
            (
                r / 1000
                for r in range(1, 1000)
                if binomial_prob_below(6, len(good_levels), r / 1000) <= alpha
            ),
            1.0,
        )
        expected[name] = cutoffs, (
            0.05 if max(cutoffs, default=-1) < blocks else relaxed_bound
        )

    rows = [
        (n, n, str(strata[n]), *counts[n].tolist(), int(labels[n]))
        for n in range(len(strata))
    ]
    columns_ddl = "n_symbols bigint, n_capitals bigint, n_dup_lines bigint, n_repeat_words bigint, quality int"
    metrics = make_df(
        spark, f"doc_id bigint, text_hash bigint, stratum string, {columns_ddl}", rows
    ).selectExpr(
        "*",
        *(f"1024 AS {name}" for name in ("n_words", "word_chars", "n_lines")),
        "false AS base_failed",
    )
    calibrated = calibrate_cutoffs(
        metrics.drop("quality"), metrics, RiskControl(false_rejection_cost=2)
    )
    results = collect_by_doc_id(apply_cutoffs(metrics, calibrated))
    for n, (cutoffs, bound) in enumerate(expected[name] for name in strata):
        assert results[n]["kept"] == all(
            ratios[n, rule] <= cutoff for rule, cutoff in cutoffs.items()
        )
        assert results[n]["calibrated_rules"] == sorted(
            list(RULES)[rule] for rule in cutoffs
        )
        assert results[n]["risk_bound"] == pytest.approx(bound)
    assert len({bound for _, bound in expected.values()}) >= 3


def test_only_base_rules_filter_edge_case_rows_without_labels(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    filtered = drop_low_quality(docs, make_df(spark, LABELS_SCHEMA, []))
    assert filtered.columns == docs.columns
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_records(filtered)
    ) == Counter(
        row for row in EDGE_CASE_ROWS if not reference_quality_metrics(row[1])[-1]
    )
