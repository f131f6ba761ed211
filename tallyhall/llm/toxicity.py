"""Detect toxic passages as maximal scoring segments, and score documents by how unlikely those are in clean text.

Labelled documents give the toxic-versus-clean log-odds of each word and each stem, under an informative Dirichlet
prior (Monroe, Colaresi and Quinn). Significant terms form the lexicon; all other words share a slightly negative
background score. The log-odds of a word's k-th occurrence within a sliding window are divided by sqrt(k), so denser
repeats always score higher. The Ruzzo-Tompa algorithm finds every maximal segment of a text in linear time.

In clean text of n words, the top segment exceeds a score s with probability 1 - exp(-K n exp(-decay s)) (Karlin and
Altschul). This extreme value distribution is fitted to leave-one-out scores of the clean training texts. It gives
every segment a length-adjusted p-value, and logistic calibration converts those p-values into a probability.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    make_valid_utf8,
    struct,
    transform,
)

from tallyhall.llm.corpus import get_labelled_texts, text_hash, select_texts
from tallyhall.llm.words import (
    TokenizedTexts,
    to_list_array,
    iter_chunks,
    mix64,
    split_terms,
)
from tallyhall.operators.joins import skew_safe_join
from tallyhall.session import materialize

# Prefix stemming lets a rare word form share counts with related forms.
STEM_BYTES = 5

# A word repeated within this many words is weaker evidence than its first occurrence.
REPEAT_WINDOW_WORDS = 100

PRIOR_PSEUDOCOUNT = 3.0
MIN_LOG_ODDS = 1.5
MIN_Z_SCORE = 3.0
MAX_BACKGROUND_SCORE = -0.005

SEGMENTS_SCHEMA = (
    "n_words bigint, segments array<struct<start: bigint, end: bigint, score: double>>"
)
COUNT_COLUMNS = ("term", "toxic", "clean")


@dataclass(frozen=True)
class Lexicon:
    """Per-term counts in `toxic` and `clean` texts, and the totals of these counts over all terms.

    Words are deduplicated per text, so a text adds 1 to a word's count and its number of distinct forms to a stem's.
    `background` is the pooled log-odds of all non-significant terms.
    """

    terms: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    toxic_total: int
    clean_total: int
    background: float

    def log_odds(
        self, toxic_counts: np.ndarray, clean_counts: np.ndarray
    ) -> np.ndarray:
        """Return the log-odds of terms with these counts, or 0 where they are not significant."""
        odds, z_score = _compute_odds_and_z_score(
            toxic_counts, clean_counts, self.toxic_total, self.clean_total
        )
        return np.where(_is_significant(odds, z_score), np.log(odds), 0.0)

    def extended(self, term_counts: pa.StructArray) -> "Lexicon":
        """Return a copy of this lexicon with `term_counts` deduplicated by term and appended."""
        terms, toxic, clean = (column.to_numpy() for column in term_counts.flatten())
        terms, unique_idx = np.unique(terms, return_index=True)
        toxic = np.append(self.toxic, toxic[unique_idx])
        clean = np.append(self.clean, clean[unique_idx])
        return replace(
            self, terms=np.append(self.terms, terms), toxic=toxic, clean=clean
        )


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model for clean text: `rate` positive segments per word, with scores that decay exponentially at `decay`."""

    rate: float
    decay: float

    def p_value(self, score: Column, n_words: Column) -> Column:
        return -expm1(-self.rate * n_words * exp(-self.decay * (score - MIN_LOG_ODDS)))


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model that reports segments with a p-value up to `significance` as passages.

    `intercept` and `slope` are the logistic calibration coefficients. `unlisted` holds the counts of any significant
    terms that overflow the size limit of `lexicon`.
    """

    lexicon: Lexicon
    unlisted: DataFrame | None
    law: ExtremeValueDistribution
    significance: float
    intercept: float
    slope: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_terms: int = 100_000,
    significance: float = 0.01,
) -> ToxicityModel:
    """Train a model on all documents whose `labels.toxic` is 0 or 1.

    The `max_terms` most significant terms are shipped in the task closure and the rest are joined, so the limit does
    not affect scores. Examples are deduplicated by text and label. Unless both classes are present, the lexicon is
    empty and every text scores roughly the fraction of toxic examples.
    """
    labelled = _sanitize_utf8(get_labelled_texts(docs, labels, "toxic"))
    examples = materialize(labelled.select("label", "text").distinct())
    lexicon, overflow_terms = _learn_lexicon(examples, max_terms)
    examples = _join_unlisted_counts(examples, lexicon, overflow_terms)
    loo_segments = materialize(
        examples.mapInArrow(
            lambda batches: _extract_segments(batches, lexicon, leave_out=True),
            f"label int, {SEGMENTS_SCHEMA}",
        )
    )
    null_dist = _fit_extreme_value_distribution(loo_segments.where("label = 0"))
    return ToxicityModel(
        lexicon,
        overflow_terms,
        null_dist,
        significance,
        *_fit_calibration(_with_evidence(loo_segments, null_dist, significance)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, its toxicity probability `score`, and all its significant `passages` in order.

    A passage has a `start` and an exclusive `end` in code points, its summed log-odds `score` and a `p_value`. Null and
    empty texts get no passages and the baseline score of a text without evidence. Long texts are not truncated.
    Duplicate rows get identical results, extra columns are ignored, and empty input produces empty output.
    """
    lexicon = model.lexicon
    texts = _join_unlisted_counts(
        _sanitize_utf8(select_texts(docs)), lexicon, model.unlisted
    )
    segments_df = texts.mapInArrow(
        lambda batches: _extract_segments(batches, lexicon),
        f"doc_id bigint, {SEGMENTS_SCHEMA}",
    )
    score = 1 / (1 + exp(-model.intercept - model.slope * col("evidence")))
    return _with_evidence(segments_df, model.law, model.significance).select(
        "doc_id", score.alias("score"), "passages"
    )


def find_maximal_segments(
    cumsum_before: Sequence[float], cumsum_after: Sequence[float]
) -> list[tuple[int, int]]:
    """Return the first and last index of every maximal scoring segment, using the Ruzzo-Tompa algorithm.

    The arguments are the cumulative scores before and after each positive-scoring element. If two nested segments
    have equal scores, the shorter one is maximal.
    """
    # Each segment links to the nearest earlier one with a lower starting sum; these links keep the scan linear.
    segments: list[tuple[int, int, int]] = []
    for last in range(len(cumsum_before)):
        first, prev_idx = last, len(segments) - 1
        while True:
            while (
                prev_idx >= 0
                and cumsum_before[segments[prev_idx][0]] >= cumsum_before[first]
            ):
                prev_idx = segments[prev_idx][2]
            if (
                prev_idx < 0
                or cumsum_after[segments[prev_idx][1]] >= cumsum_after[last]
            ):
                break
            merge_idx = prev_idx
            first, _, prev_idx = segments[merge_idx]
            del segments[merge_idx:]
        segments.append((first, last, prev_idx))
    return [(first, last) for first, last, _ in segments]


def _sanitize_utf8(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", make_valid_utf8("text"))


def _hash_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word and the hash of its stem."""
    return words.hashes().view(np.int64), mix64(words.hashes(STEM_BYTES)).view(np.int64)


def _text_term_keys(text_ids: np.ndarray, terms: np.ndarray) -> pd.Index:
    """Return a composite hash key for each (text, term) pair."""
    return pd.Index(mix64(terms).view(np.int64) + text_ids)


def _count_term_occurrences(
    text_ids: np.ndarray, terms: np.ndarray, counted: np.ndarray | None = None
) -> np.ndarray:
    """For each word, count the words in its text with the same term, restricted to the `counted` mask if given."""
    codes, _ = _text_term_keys(text_ids, terms).factorize()
    return np.bincount(codes, counted).astype(np.int64)[codes]


def _compute_odds_and_z_score(
    toxic: np.ndarray | Column,
    clean: np.ndarray | Column,
    toxic_total: int,
    clean_total: int,
) -> tuple[np.ndarray | Column, np.ndarray | Column]:
    """Return a term's posterior odds ratio and its z-score.

    The Dirichlet prior adds `PRIOR_PSEUDOCOUNT` occurrences to every term, split between the classes in proportion
    to their totals, which shrinks rare terms towards even odds.
    """
    base_rate = (toxic_total + 1) / (toxic_total + clean_total + 2)
    odds = (toxic / base_rate + PRIOR_PSEUDOCOUNT) / (
        clean / (1 - base_rate) + PRIOR_PSEUDOCOUNT
    )
    return (
        odds,
        (toxic - base_rate * (toxic + clean))
        / (base_rate * (1 - base_rate) * (toxic + clean + PRIOR_PSEUDOCOUNT)) ** 0.5,
    )


def _is_significant(
    odds: np.ndarray | Column, z_score: np.ndarray | Column
) -> np.ndarray | Column:
    return (odds >= math.exp(MIN_LOG_ODDS)) & (z_score >= MIN_Z_SCORE)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's counts by class, plus `most_clean`, the largest contribution of any single clean text."""
    for chunk in iter_chunks(batches):
        words = split_terms(chunk["text"])
        text_ids = words.owners()
        terms = _hash_terms(words)
        unique_idx = np.flatnonzero(~_text_term_keys(text_ids, terms[0]).duplicated())
        text_ids = text_ids[unique_idx]
        is_toxic = chunk["label"].to_numpy()[text_ids] == 1
        for hashes in terms:
            codes, unique_terms = pd.factorize(hashes[unique_idx])
            toxic, clean = (
                np.bincount(codes[mask], minlength=len(unique_terms))
                for mask in (is_toxic, ~is_toxic)
            )
            max_clean = np.zeros_like(clean)
            np.maximum.at(
                max_clean,
                codes,
                _count_term_occurrences(text_ids, hashes[unique_idx]) * ~is_toxic,
            )
            yield pa.record_batch(
                {
                    "term": unique_terms,
                    "toxic": toxic,
                    "clean": clean,
                    "most_clean": max_clean,
                }
            )


def _learn_lexicon(
    examples: DataFrame, max_terms: int
) -> tuple[Lexicon, DataFrame | None]:
    term_counts = materialize(
        examples.mapInArrow(
            _count_terms, "term bigint, toxic bigint, clean bigint, most_clean bigint"
        )
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.max("most_clean").alias("most_clean"),
        )
    )
    totals = [
        total or 0 for total in term_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    ]
    # Leave-one-out calibration also needs the terms that become significant when a single clean text is excluded.
    odds, z_score = _compute_odds_and_z_score(
        col("toxic"), col("clean") - col("most_clean"), *totals
    )
    candidates = term_counts.where(_is_significant(odds, z_score))
    top_terms = candidates.orderBy(z_score.desc(), "term").limit(max_terms)
    top_terms_table = top_terms.toArrow()
    lexicon = Lexicon(
        *(top_terms_table[name].to_numpy() for name in COUNT_COLUMNS),
        *totals,
        _compute_background_score(candidates, *totals),
    )
    if top_terms_table.num_rows < max_terms:
        return lexicon, None
    return lexicon, materialize(
        candidates.join(top_terms.select("term"), "term", "left_anti").select(
            *COUNT_COLUMNS
        )
    )


def _compute_background_score(
    term_counts: DataFrame, toxic_total: int, clean_total: int
) -> float:
    significant_terms = term_counts.where(
        _is_significant(
            *_compute_odds_and_z_score(
                col("toxic"), col("clean"), toxic_total, clean_total
            )
        )
    )
    toxic, clean = (
        total or 0
        for total in significant_terms.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    return min(
        math.log((1 - toxic / (toxic_total + 1)) / (1 - clean / (clean_total + 1))),
        MAX_BACKGROUND_SCORE,
    )


def _join_unlisted_counts(
    texts: DataFrame, lexicon: Lexicon, overflow_terms: DataFrame | None
) -> DataFrame:
    """Add an `unlisted` column with the counts of the `overflow_terms` that occur in each text."""
    if overflow_terms is None:
        return texts

    def extract_unlisted_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        term_index = pd.Index(lexicon.terms)
        for chunk in iter_chunks(batches):
            words = split_terms(chunk["text"])
            text_ids = words.owners()
            for hashes in _hash_terms(words):
                mask = (term_index.get_indexer(hashes) < 0) & ~_text_term_keys(
                    text_ids, hashes
                ).duplicated()
                yield pa.record_batch(
                    {
                        "text_hash": chunk["text_hash"].take(text_ids[mask]),
                        "term": hashes[mask],
                    }
                )

    hashed_texts = texts.select("*", text_hash())
    matched_terms = skew_safe_join(
        hashed_texts.mapInArrow(
            extract_unlisted_terms, "text_hash bigint, term bigint"
        ),
        overflow_terms,
        ["term"],
        "inner",
    )
    counts_by_text = matched_terms.groupBy("text_hash").agg(
        collect_set(struct(*COUNT_COLUMNS)).alias("unlisted")
    )
    return skew_safe_join(hashed_texts, counts_by_text, ["text_hash"]).drop("text_hash")


def _extract_segments(
    batches: Iterable[pa.RecordBatch], base_lexicon: Lexicon, leave_out: bool = False
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with `n_words` and its maximal `segments`.

    With `leave_out`, each text's own contribution is subtracted from the counts for its `label` (leave-one-out).
    """
    lexicon = base_lexicon
    term_index = pd.Index(base_lexicon.terms)
    background = base_lexicon.background
    for chunk in iter_chunks(batches):
        if "unlisted" in chunk.column_names:
            lexicon = base_lexicon.extended(chunk["unlisted"].flatten())
            chunk = chunk.drop_columns("unlisted")
            term_index = pd.Index(lexicon.terms)
        words = split_terms(chunk["text"])
        terms = _hash_terms(words)
        labels = chunk["label"].to_numpy() if leave_out else None
        scores = _score_words(words.owners(), terms, lexicon, term_index, labels)
        hits = np.flatnonzero(scores)
        scores[hits] /= np.sqrt(_count_recent_occurrences(hits, terms[0], words.bounds))
        first_words = []
        last_words = []
        segment_scores = []
        bounds = [0]
        for low, high in pairwise(np.searchsorted(hits, words.bounds)):
            if len(text_hits := hits[low:high]):
                cumsum_after = np.cumsum(
                    scores[text_hits] - background
                ) + background * (text_hits - text_hits[0])
                cumsum_before = cumsum_after - scores[text_hits]
                for first, last in find_maximal_segments(
                    cumsum_before.tolist(), cumsum_after.tolist()
                ):
                    first_words.append(text_hits[first])
                    last_words.append(text_hits[last])
                    segment_scores.append(cumsum_after[last] - cumsum_before[first])
            bounds.append(len(segment_scores))
        _, starts, ends = words.spans(
            np.array(first_words, np.int64), np.array(last_words, np.int64)
        )
        segments = pa.StructArray.from_arrays(
            [starts, ends, np.array(segment_scores)], ["start", "end", "score"]
        )
        output_batch = chunk.drop_columns("text").append_column(
            "n_words", pa.array(words.counts())
        )
        yield output_batch.append_column(
            "segments", to_list_array(np.array(bounds), segments)
        )


def _score_words(
    text_ids: np.ndarray,
    terms: Sequence[np.ndarray],
    lexicon: Lexicon,
    term_index: pd.Index,
    labels: np.ndarray | None,
) -> np.ndarray:
    """Return the highest log-odds among each word's terms, using leave-one-out counts if `labels` is given."""
    scores = np.zeros(len(text_ids))
    for hashes in terms:
        lexicon_idx = term_index.get_indexer(hashes)
        matches = np.flatnonzero(lexicon_idx >= 0)
        match_text_ids = text_ids[matches]
        toxic = lexicon.toxic[lexicon_idx[matches]]
        clean = lexicon.clean[lexicon_idx[matches]]
        if labels is not None:
            own_counts = _count_term_occurrences(
                match_text_ids,
                hashes[matches],
                counted=~_text_term_keys(
                    match_text_ids, terms[0][matches]
                ).duplicated(),
            )
            toxic = toxic - own_counts * labels[match_text_ids]
            clean = clean - own_counts * (1 - labels[match_text_ids])
        scores[matches] = np.maximum(scores[matches], lexicon.log_odds(toxic, clean))
    return scores


def _count_recent_occurrences(
    hits: np.ndarray, hashes: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Count each hit's word in the preceding `REPEAT_WINDOW_WORDS` words of its text, plus the hit itself.

    Occurrences outside the window are ignored, so a continually repeated word keeps adding evidence at a steady rate.
    """
    text_start = bounds[np.searchsorted(bounds, hits, side="right") - 1]
    # Offset each word's positions into a disjoint range, so one sorted array can be searched for all words.
    offsets = pd.factorize(hashes[hits])[0] * len(hashes)
    sorted_keys = np.sort(offsets + hits)
    window_start = np.maximum(hits - REPEAT_WINDOW_WORDS, text_start)
    return np.searchsorted(sorted_keys, offsets + hits, side="right") - np.searchsorted(
        sorted_keys, offsets + window_start
    )


def _with_evidence(
    segments_df: DataFrame, null_dist: ExtremeValueDistribution, significance: float
) -> DataFrame:
    """Add the significant `passages` and `evidence`: log1p of their total surprisal, or else of the top segment's."""

    def surprisal(p_value: Column) -> Column:
        return -log(greatest(p_value, lit(math.ulp(0.0))))

    with_p_values = transform(
        "segments",
        lambda segment: segment.withField(
            "p_value", null_dist.p_value(segment["score"], col("n_words"))
        ),
    )
    total_surprisal = aggregate(
        "passages.p_value", lit(0.0), lambda acc, p_value: acc + surprisal(p_value)
    )
    max_surprisal = surprisal(coalesce(array_min("segments.p_value"), lit(1.0)))
    return (
        segments_df.withColumn("segments", with_p_values)
        .withColumn(
            "passages",
            F.filter("segments", lambda segment: segment["p_value"] <= significance),
        )
        .withColumn("evidence", log1p(greatest(total_surprisal, max_surprisal)))
    )


def _fit_extreme_value_distribution(
    clean_examples: DataFrame,
) -> ExtremeValueDistribution:
    """Fit the null distribution to the top segment score of each clean text.

    The rate is estimated from the texts without any segment, and the decay from the top scores' excess over the
    minimum possible score. The decay is capped at 1, the value for exact log-odds, since estimated log-odds should not
    do better. One pseudo-observation keeps both estimates finite.
    """
    excess = array_max("segments.score") - MIN_LOG_ODDS
    histogram = (
        clean_examples.where("n_words > 0")
        .groupBy(F.round(log("n_words"), 1).alias("log_words"))
        .agg(
            count("*").alias("texts"),
            count(excess).alias("hit"),
            F.sum(excess).alias("excess"),
        )
        .toPandas()
    )
    n_words = np.exp(histogram["log_words"])
    n_hits = histogram["hit"]
    n_misses = histogram["texts"] - histogram["hit"]
    rates = np.logspace(-15, 0, 1501)
    log_likelihoods = [
        math.log(rate)
        + n_hits @ np.log(-np.expm1(-rate * n_words))
        - rate * (n_misses @ n_words)
        for rate in rates.tolist()
    ]
    decay = min((n_hits.sum() + 1) / (histogram["excess"].sum() + 1), 1)
    return ExtremeValueDistribution(
        float(rates[np.argmax(log_likelihoods)]), float(decay)
    )


def _fit_calibration(examples: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression of label on binned evidence, using Newton's method and a weak normal prior."""
    histogram = (
        examples.groupBy(F.round("evidence", 2).alias("evidence"))
        .agg(count("*").alias("texts"), F.sum("label").alias("toxic"))
        .toArrow()
    )
    evidence, n_texts, n_toxic = (
        column.to_numpy() for column in histogram.sort_by("evidence").columns
    )
    design_matrix = np.stack([np.ones(len(evidence)), evidence], axis=1)
    prior_mean = np.array([-1.0, 1.0])
    prior_precision = 0.25
    coefs = np.zeros(2)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design_matrix @ coefs))
        gradient = design_matrix.T @ (n_toxic - n_texts * probs) - prior_precision * (
            coefs - prior_mean
        )
        hessian = design_matrix.T * (
            n_texts * probs * (1 - probs)
        ) @ design_matrix + prior_precision * np.eye(2)
        coefs += np.linalg.solve(hessian, gradient)
    return float(coefs[0]), float(coefs[1])
