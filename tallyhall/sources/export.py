"""Readers for the input directory, where each table is a Parquet file or directory named NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhall.sources.files import StoragePath
from tallyhall.sources.tables import Table


class SchemaError(ValueError):
    """Raised when an input table does not match its declared schema."""


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.columns).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream that picks up new files as they arrive."""
    validate_schema(spark, data_dir, table)
    path = table_path(data_dir, table)
    if StoragePath(spark, path).is_file():
        # The file stream source accepts a directory or a glob, but not the literal path of a single file.
        path = f"{data_dir}/{{{table.name}}}.parquet"
    reader = spark.readStream.schema(table.columns)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def validate_schema(spark: SparkSession, data_dir: str, table: Table) -> None:
    """Raise `SchemaError` if a declared column is missing or has the wrong type; Parquet would read it as null."""
    # All timestamps are UTC, so `timestamp` and `timestamp_ntz` are treated as equivalent.
    dtypes = spark.read.parquet(table_path(data_dir, table)).dtypes
    actual_types = {
        name: "timestamp_ntz" if dtype == "timestamp" else dtype
        for name, dtype in dtypes
    }
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(table.columns)
    }
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaError(f"{table.name}: {'; '.join(mismatches)}")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
