"""Readers for the corpus tables, and shared helpers for selecting operator input and filtering documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from tallyhall.llm.sieve import CAPACITY, split_by_bloom_filter
from tallyhall.session import MAX_BROADCAST_KEYS, materialize
from tallyhall.sources.files import StoragePath

NUM_FOLDS = 5

# Spark's default minimum file split size.
MIN_SPLIT_MEGABYTES = 4


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang`, `source` and `n_chars`.

    Processing text costs far more than reading it, so a table too small to give each core a split is repartitioned.
    """
    path = f"{data_dir}/documents.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    size_mb = StoragePath(spark, path).size() >> 20
    return (
        docs.repartition(min(size_mb, num_cores), "doc_id")
        if 1 < size_mb < num_cores * MIN_SPLIT_MEGABYTES
        else docs
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the documents: `doc_id`, and `quality` and `toxic` as 0 or 1."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the corpus: `item_id` and `text`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chat transcripts: `conv_id`, `turn`, `role` and `text`."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit("")).alias("text")


def text_hash(column: str = "text") -> Column:
    """Hash the text. Together with `doc_id`, the hash identifies a row even when ids are null or reused."""
    return xxhash64(text_or_empty(column)).alias("text_hash")


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), text_or_empty(), *extra_columns)


def alias_passthrough_columns(
    docs: DataFrame, excluded_columns: Sequence[str]
) -> tuple[list[Column], list[Column]]:
    """Return two projections: one aliases the columns of `docs` to avoid collisions, the other restores their names."""
    name_by_alias = {
        f"passenger_{index}": name
        for index, name in enumerate(docs.drop(*excluded_columns).columns)
    }
    quoted_names = {
        alias: "`" + name.replace("`", "``") + "`"
        for alias, name in name_by_alias.items()
    }
    return [col(quoted_names[alias]).alias(alias) for alias in name_by_alias], [
        col(alias).alias(name_by_alias[alias]) for alias in name_by_alias
    ]


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_fold(fold: int) -> Column:
    """Check whether a row's id hashes to the given fold out of `NUM_FOLDS`. Rows with a null id are in no fold."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def get_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one `label` per `doc_id`, ignoring non-binary values, null ids and ids with conflicting labels."""
    typed_labels = labels.select(
        col("doc_id").cast("bigint"), col(column).cast("int").alias("label")
    )
    return (
        typed_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def get_labelled_texts(docs: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Return `doc_id`, `text` and `label` for the rows that have a label in `get_binary_labels`."""
    candidates_df, _, binary_labels = _prepare_join(
        select_texts(docs), get_binary_labels(labels, column)
    )
    return candidates_df.join(binary_labels, "doc_id")


def anti_join_documents(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` that have no match in `lookup_df` on `doc_id` and `text_hash`."""
    candidates_df, unmatched_df, keys = _prepare_join(
        docs, lookup_df.select("doc_id", "text_hash").distinct()
    )
    return _join_on_document_key(candidates_df, keys, "left_anti").union(unmatched_df)


def semi_join_documents(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` that have a match in `lookup_df` on `doc_id` and `text_hash`."""
    candidates_df, _, keys = _prepare_join(
        docs, lookup_df.select("doc_id", "text_hash").distinct()
    )
    return _join_on_document_key(candidates_df, keys, "left_semi")


def _prepare_join(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the candidate rows to join, the rows known to match no key, and the keys with a join hint.

    Small key sets are broadcast. For larger ones, only rows that pass a Bloom filter on the keys are shuffled. The
    filter is skipped if the keys exceed its capacity.
    """
    keys = materialize(keys)
    num_keys = keys.count()
    if num_keys <= MAX_BROADCAST_KEYS:
        return docs, docs.limit(0), broadcast(keys)
    candidates_df, unmatched_df = (
        split_by_bloom_filter(docs, keys)
        if num_keys <= CAPACITY
        else (docs, docs.limit(0))
    )
    return candidates_df, unmatched_df, keys.hint("merge")


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    same_id = col("docs.doc_id").eqNullSafe(col("listed.doc_id"))
    same_text = text_hash("docs.text") == col("listed.text_hash")
    return docs.alias("docs").join(keys.alias("listed"), same_id & same_text, how)
