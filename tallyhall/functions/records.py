"""JSON serialization that preserves microsecond timestamp precision."""

from pyspark.sql import Column
from pyspark.sql.functions import from_json, to_json

JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def to_json_record(value: Column) -> Column:
    return to_json(value, JSON_OPTIONS)


def from_json_record(text: Column | str, schema: str) -> Column:
    return from_json(text, schema, JSON_OPTIONS)
