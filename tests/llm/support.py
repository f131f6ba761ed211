"""Helpers for building small test corpora. All text here is made up for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"

SYLLABLES = [
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ké",
    "li",
    "mo",
    "ña",
    "pe",
    "ro",
    "su",
    "tü",
    "va",
]

# Names that the operators use for intermediate and output columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "text_hash",
        "label",
        "stratum",
        "words",
        "score",
        "seed",
        "row",
        "key",
        "size",
        "shard",
        "slot",
        "position",
    ),
    *(
        "copy",
        "copies",
        "rate",
        "draw",
        "shuffle_key",
        "set_id",
        "kept",
        "docs",
        "listed",
        "passenger_0",
        "a.b",
        "c`d",
    ),
)


def generate_words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: object, count: int = 80) -> str:
    return " ".join(generate_words(seed, count))


def reference_split_words(text: str | None, lower: bool = True) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters. Used as a reference implementation."""
    normalized = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", normalized)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "🌱 Ünï\N{NO-BREAK SPACE}cödé \x00 \x1c  text\r\n",
    "x" * 70_000,
    prose("very long", 40_000),
]
# Edge-case texts, a duplicate row, and two rows with a null id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=9000),
    *[(9100, prose("repeated"))] * 2,
    (None, prose("no id")),
    (None, None),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text, ...) rows, padded with nulls, and add columns with conflicting names."""
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None, None)[:5] for row in rows]
    )
    escaped_names = (name.replace("`", "``") for name in CONFLICTING_COLUMN_NAMES)
    return docs_df.repartition(3).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in escaped_names)
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict[int | None, dict]:
    return {row["doc_id"]: row for row in collect_records(df)}
