"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The input folder contains `documents`, `labels` and `benchmark`. Each stage consumes the full output of the previous
one. All stages but the last preserve the input columns, whatever their names, and empty input produces empty output.
Texts are never truncated, either for evaluation or in the output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhall.llm.corpus import read_benchmark, read_documents, read_labels
from tallyhall.llm.decontamination import drop_contaminated
from tallyhall.llm.jaccard_join import drop_near_duplicates
from tallyhall.llm.mixing import mix_sources, compute_source_rates
from tallyhall.llm.quality_rules import drop_low_quality
from tallyhall.llm.queries import NUM_SHARDS
from tallyhall.llm.sharding import assign_shards, write_shards
from tallyhall.session import build_session, new_temp_path
from tallyhall.sources.files import StoragePath


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Thresholds are calibrated per language."""
    return drop_low_quality(docs, read_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates, and one copy of each repeated row."""
    return drop_near_duplicates(docs)


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark passage, ignoring coincidental overlap. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample and shuffle rows so that each source, including null, is weighted by the square root of its size."""
    return mix_sources(docs, compute_source_rates(docs), labelled=False)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `size`, `shard` and `slot`. Copies of a text go to the same shard and are spread out within it."""
    return assign_shards(docs, NUM_SHARDS, scatter=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlap),
    ("mixing", mix_to_target_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's output stays in the shared folder until the next stage completes."""
    docs = read_documents(spark, sf_dir)
    previous_path = None
    for name, stage in STAGES:
        stage_path = f"{new_temp_path(spark)}-{name}"
        stage(spark, docs, sf_dir).write.parquet(stage_path)
        if previous_path:
            StoragePath(spark, previous_path).remove()
        docs = spark.read.parquet(stage_path)
        previous_path = stage_path
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "input",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.input), args.output)


if __name__ == "__main__":
    main()
