"""Tokenize a corpus into files of bit-packed token ids, and read back documents or arbitrary token windows.

Spark range-partitions and sorts the texts by id, and each task encodes and writes its own partition. The output
directory holds the files under `tokens` and a Parquet `manifest` that lists them in order with their token offsets.

Each task attempt writes to unique file names. The manifest is written last and lists only the attempts Spark accepted,
so a lost executor can leave an orphaned file behind but never adds a corrupt or duplicate file to the corpus.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tallyhall.llm.bit_packing import (
    TokenBlock,
    TokenFile,
    required_bits,
    write_token_file,
)
from tallyhall.llm.corpus import get_shuffle_partitions, text_hash, select_texts
from tallyhall.llm.encoding import Encoder
from tallyhall.llm.words import to_list_array, counts_to_bounds, iter_chunks
from tallyhall.operators.joins import skew_safe_join
from tallyhall.operators.ordered import look_back
from tallyhall.session import materialize
from tallyhall.sources.files import StoragePath

BLOCK_TEXT_BYTES = 4 << 20
BLOCKS_PER_FILE = 128

# Bin size, in tokens, for the range join between windows and the files that contain them.
TOKENS_PER_SPLIT = 1 << 24

FILE_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint"


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, eos_id: int) -> None:
    """Write the token ids of each text, followed by `eos_id`, to a new directory in ascending `doc_id` order.

    `tokenizer_file` is a local file in the `tokenizers` library format and is read only on the driver. A null or empty
    text produces just `eos_id`, and long texts are not truncated. Null `doc_id`s sort first, ties are broken by text
    hash, and duplicate rows are each written. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if StoragePath(spark, path).exists():
        raise FileExistsError(path)
    path, tokenizer_json = StoragePath(spark, path).uri(), Path(
        tokenizer_file
    ).read_text(encoding="utf-8")
    bit_width = max(
        required_bits(eos_id),
        required_bits(max(Tokenizer.from_str(tokenizer_json).get_vocab().values())),
    )
    state_bc = spark.sparkContext.broadcast({"definition": tokenizer_json})
    schema = to_arrow_schema(StructType.fromDDL(FILE_SCHEMA))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        task = TaskContext.get()
        encoder = state_bc.value.pop("encoder", None) or Encoder(
            state_bc.value["definition"]
        )
        blocks = (
            _encode_block(chunk, encoder, eos_id)
            for chunk in iter_chunks(batches, BLOCK_TEXT_BYTES)
        )
        for file_index, indexed_blocks in groupby(
            enumerate(blocks), lambda pair: pair[0] // BLOCKS_PER_FILE
        ):
            file_name = (
                f"{task.partitionId():08d}-{file_index:06d}-{task.taskAttemptId()}.tok"
            )
            doc_ids, num_tokens = write_token_file(
                f"{path}/tokens/{file_name}",
                (block for _, block in indexed_blocks),
                bit_width,
            )
            entry = (
                file_name,
                doc_ids[0].as_py(),
                doc_ids[-1].as_py(),
                len(doc_ids),
                num_tokens,
            )
            yield pa.record_batch([[value] for value in entry], schema=schema)
        state_bc.value["encoder"] = encoder

    sort_cols = ["doc_id", "text_hash"]
    sorted_df = (
        select_texts(docs, text_hash())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    texts_df = sorted_df.select("doc_id", make_valid_utf8("text").alias("text"))
    files_df = materialize(texts_df.mapInArrow(write_partition, FILE_SCHEMA))
    look_back(
        files_df, [], ["file"], sums={"first_token": col("tokens")}
    ).write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per `file` with its `doc_id` range, `documents` and `tokens` counts, and `first_token` offset."""
    return spark.read.parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """Return each document's `doc_id`, global `start` offset, `n_tokens` (including the EOS token) and token `ids`.

    `ids` is an array, or binary of little-endian unsigned 32-bit integers if `as_bytes` is set.
    """
    path = StoragePath(spark, path).uri()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            start = entry["first_token"]
            with TokenFile(f"{path}/tokens/{entry['file']}") as file:
                for doc_ids, lengths, ids in file.blocks():
                    bounds = counts_to_bounds(lengths)
                    ids_array = (
                        _to_binary_array(bounds, ids)
                        if as_bytes
                        else to_list_array(bounds, ids.view(np.int32))
                    )
                    columns = {
                        "doc_id": doc_ids,
                        "start": start + bounds[:-1],
                        "n_tokens": lengths,
                        "ids": ids_array,
                    }
                    yield pa.record_batch(columns)
                    start += len(ids)

    manifest_df = read_manifest(spark, path).select("file", "first_token")
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return manifest_df.repartitionByRange(
        get_shuffle_partitions(manifest_df), "file"
    ).mapInArrow(read_partition, schema)


def read_windows(starts_df: DataFrame, path: str, length: int) -> DataFrame:
    """Return the `length` token `ids` from each distinct `start`, spanning document and file boundaries.

    Only the required bytes are read. Windows are truncated at the end of the corpus, and null or out-of-range starts
    produce no row.
    """
    if length < 1:
        raise ValueError(f"a window needs at least one id: {length}")
    path = StoragePath(starts_df.sparkSession, path).uri()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for file_name, rows in groupby(batch.to_pylist(), lambda row: row["file"]):
                with TokenFile(f"{path}/tokens/{file_name}") as file:
                    parts += [
                        file.ids(row["offset"], row["offset"] + length) for row in rows
                    ]
            ids = to_list_array(
                counts_to_bounds([len(part) for part in parts]),
                np.concatenate(parts).view(np.int32),
            )
            yield pa.record_batch(
                {"start": batch["start"], "file": batch["file"], "ids": ids}
            )

    def explode_bins(start_col: str, num_tokens: int | str) -> str:
        last_expr = f"({start_col} + {num_tokens} - 1)"
        return f"explode(sequence({start_col} DIV {TOKENS_PER_SPLIT}, {last_expr} DIV {TOKENS_PER_SPLIT})) AS stretch"

    windows_df = (
        starts_df.selectExpr("bigint(start)")
        .where("start >= 0")
        .selectExpr("*", explode_bins("start", length))
    )
    files_df = read_manifest(starts_df.sparkSession, path).selectExpr(
        "*", explode_bins("first_token", "tokens")
    )
    return (
        skew_safe_join(windows_df, files_df, ["stretch"], "inner")
        .where(f"start < first_token + tokens AND first_token < start + {length}")
        .selectExpr("file", "start", "start - first_token AS offset")
        .distinct()
        .orderBy("file", "start")
        .mapInArrow(read_partition, "start bigint, file string, ids array<int>")
        .groupBy("start")
        .agg(expr("flatten(sort_array(collect_list(struct(file, ids))).ids) AS ids"))
    )


def _encode_block(chunk: pa.RecordBatch, encoder: Encoder, eos_id: int) -> TokenBlock:
    ids, bounds = encoder.encode(chunk["text"])
    return TokenBlock(
        chunk["doc_id"], np.diff(bounds) + 1, np.insert(ids, bounds[1:], eos_id)
    )


def _to_binary_array(bounds: np.ndarray, ids: np.ndarray) -> pa.Array:
    offsets = pa.array(bounds * ids.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(ids)]
    )
