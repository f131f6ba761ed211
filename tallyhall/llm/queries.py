"""Queries that apply each operator to the full `documents` table of an input directory, with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    log2,
)

from tallyhall.llm.corpus import (
    in_fold,
    read_benchmark,
    read_documents,
    read_labels,
    text_hash,
    text_or_empty,
)
from tallyhall.llm.decontamination import build_contamination_report
from tallyhall.llm.importance import resample
from tallyhall.llm.jaccard_join import cluster_documents
from tallyhall.llm.language_model import score_texts, train_language_model
from tallyhall.llm.mixing import mix_sources, compute_source_rates
from tallyhall.llm.quality_classifier import score_quality, train_quality_model
from tallyhall.llm.quality_rules import evaluate_quality
from tallyhall.llm.sharding import assign_shards, record_size
from tallyhall.llm.token_counts import (
    compute_length_histogram,
    compute_length_profile,
    read_ranks,
)
from tallyhall.llm.token_files import read_tokens, write_tokens
from tallyhall.llm.toxicity import score_toxicity, train_toxicity
from tallyhall.session import new_temp_path

NUM_SHARDS = 40
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# Folds (one fifth of the ids each) held out from training so that they can be used to evaluate the models.
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1

TOXICITY_THRESHOLD = 0.5
# Rejecting a good document costs more than keeping a low-quality one.
QUALITY_THRESHOLD = 0.3


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps the `benchmark` table."""
    return build_contamination_report(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's size, checksum, shard and slot, with identical texts co-located in one shard.

    Shards are balanced by bytes, as recorded in `law`. Adding a shard would move every shard boundary, so
    `grown_shard` is null.
    """
    records = read_documents(spark, data_dir).select(
        "doc_id",
        record_size().alias("bytes"),
        crc32(text_or_empty()).alias("text_crc32"),
        text_hash(),
    )
    return assign_shards(
        records, NUM_SHARDS, key=col("text_hash"), size=col("bytes")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on four of the five folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates."""
    return cluster_documents(read_documents(spark, data_dir))


def token_length_profile(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count documents by token length and report how much a context limit of each length retains.

    `vocabulary_path` is a BPE ranks file and defaults to `VOCABULARY_FILE` under TOKENIZER_DIR.
    """
    ranks = read_ranks(vocabulary_path or _resolve_tokenizer_path(VOCABULARY_FILE))
    return compute_length_profile(
        compute_length_histogram(read_documents(spark, data_dir), ranks)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a shuffled mixture the size of the corpus, weighting each source by the square root of its size."""
    docs = read_documents(spark, data_dir)
    return mix_sources(docs, compute_source_rates(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules, with cutoffs calibrated per language.

    `calibrated_rules` lists the rules that have a calibrated cutoff. If it is empty, only the base rules were applied.
    `risk_bound` is the certified upper bound on the fraction of the language's good documents that these rules reject.
    """
    return evaluate_quality(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", array_join("failed_rules", ",").alias("failed_rules")),
        array_join("calibrated_rules", ",").alias("calibrated_rules"),
        "risk_bound",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and list its toxic passages."""
    docs = read_documents(spark, data_dir)
    model = train_toxicity(docs, _read_training_labels(spark, data_dir))
    return _with_predictions(
        score_toxicity(docs, model), TOXICITY_THRESHOLD, "passages"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. Language and source are excluded from the features to avoid bias."""
    docs = read_documents(spark, data_dir)
    metadata = [floor(log2(coalesce("n_chars", length(text_or_empty()))))]
    model = train_quality_model(docs, _read_training_labels(spark, data_dir), metadata)
    return _with_predictions(score_quality(docs, model, metadata), QUALITY_THRESHOLD)


def packed_token_index(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Write the corpus as packed token ids to the shared directory and return each document's offset and checksum.

    `tokenizer_path` is a `tokenizers` library file and defaults to `TOKENIZER_FILE` under TOKENIZER_DIR.
    """
    output_dir = new_temp_path(spark)
    tokenizer_path = tokenizer_path or _resolve_tokenizer_path(TOKENIZER_FILE)
    write_tokens(
        read_documents(spark, data_dir), output_dir, tokenizer_path, END_OF_DOCUMENT_ID
    )
    tokens = read_tokens(spark, output_dir, as_bytes=True)
    return tokens.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every document by its similarity to the `benchmark` table, and rank the 25% that are sampled."""
    resampled = resample(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def _resolve_tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a vocabulary file, or set TOKENIZER_DIR to the folder of {name}"
        )
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labels(spark, data_dir).filter(~in_fold(CLASSIFIER_TEST_FOLD))


def _with_predictions(
    scores: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        in_fold(CLASSIFIER_TEST_FOLD).alias("held_out"),
        "score",
        predicted,
        *extra_cols,
    )
