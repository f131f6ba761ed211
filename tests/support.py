"""Shared helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhall.sources import tables
from tallyhall.specs import load_spec

INPUT_TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.Table)
}


def make_arrow_table(schema_ddl: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, schema_ddl: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema_ddl, rows), StructType.fromDDL(schema_ddl)
    )


def group(group_id: int, **overrides: object) -> dict:
    return {
        "group_id": group_id,
        "lang": "it",
        "bot_inside": True,
        "weekly_digest": True,
    } | overrides


def make_message_rows(*bursts: tuple) -> list[tuple]:
    """Expand (group, user, timestamp, count) tuples into message rows with sequential IDs."""
    messages = [burst[:3] for burst in bursts for _ in range(burst[3])]
    return [(msg_id, *message) for msg_id, message in enumerate(messages)]


def write_input_tables(data_dir: Path, **rows: list) -> str:
    """Write all input tables and return the directory path. Tables with no rows given are written empty."""
    for name in INPUT_TABLES:
        append_input_file(data_dir, name, rows.get(name, []))
    return str(data_dir)


def append_input_file(data_dir: Path, table_name: str, rows: list) -> None:
    """Append a Parquet part file to an input table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(INPUT_TABLES[table_name].columns, rows),
        table_dir / f"part-{part_number}.parquet",
    )


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by the non-floating-point columns with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns or table.column_names)
    sort_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring order and comparing floats with a small tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual),
        collect_sorted_rows(expected, *actual.column_names),
        strict=True,
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual.column_names}\n{actual_row}\n{expected_row}"


def assert_matches_spec(
    actual: DataFrame | pa.Table, data_dir: str, spec_name: str
) -> None:
    assert_same_rows(actual, query_duckdb(data_dir, load_spec(spec_name)))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


@contextmanager
def spark_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised by a test to simulate the process being killed in the middle of a job."""


def stop(*_arguments: object, **_options: object) -> None:
    raise SimulatedCrash("stopped by the test")
