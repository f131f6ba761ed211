"""End-to-end tests of the operators and the corpus pipeline on complete input directories."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhall.llm import queries
from tallyhall.llm.corpus import read_documents
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    prose,
    collect_records,
)
from tests.support import make_arrow_table

SCORES_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"


def write_corpus(data_dir, doc_rows: list[tuple], benchmark_rows: list[tuple]) -> str:
    tables = {
        "documents": make_arrow_table(
            DOCUMENTS_SCHEMA, [(*row, None, None, None)[:5] for row in doc_rows]
        ),
        "labels": make_arrow_table(LABELS_SCHEMA, []),
        "benchmark": make_arrow_table(BENCHMARK_SCHEMA, benchmark_rows),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_are_accurate_on_holdout_set(spark, data_root, query, label):
    scored = collect_by_doc_id(
        query(spark, str(data_root / "sf0.1")).filter("held_out")
    )
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pylist()
    confusion_matrix = Counter(
        (row[label], scored[row["doc_id"]]["predicted"])
        for row in labels
        if row["doc_id"] in scored
    )
    assert all(
        confusion_matrix[truth, truth] > 9 * confusion_matrix[truth, 1 - truth]
        for truth in (0, 1)
    )


def test_language_model_beats_unigram_baseline_on_holdout_set(spark, data_root):
    scored = collect_records(
        queries.language_model_scores(spark, str(data_root / "sf0.01")).filter(
            "held_out"
        )
    )
    assert sum(row["score"] - row["base_score"] for row in scored) > 0.1 * sum(
        row["n_tokens"] for row in scored
    )


def test_each_pipeline_stage_produces_expected_rows(spark, tmp_path):
    question = prose("question", 20)
    clean_rows = [
        (doc_id, prose(doc_id), "en", "web" if doc_id % 10 else "books")
        for doc_id in range(200)
    ]
    dropped_by_stage = {
        "quality_rules": [
            (300, "too short"),
            (301, "again and " * 40),
            *EDGE_CASE_ROWS[:6],
            (None, None),
        ],
        "near_duplicates": [
            (302, prose(1)),
            (303, f"{prose(2)} and more"),
            EDGE_CASE_ROWS[7],
        ],
        "decontamination": [(304, f"{prose(304)} {question}")],
    }
    rows = [
        *clean_rows,
        *EDGE_CASE_ROWS[6:8],
        EDGE_CASE_ROWS[9],
        *(row for dropped in dropped_by_stage.values() for row in dropped),
    ]
    data_dir = write_corpus(tmp_path, rows, [(1, question)])

    docs, remaining = documents(spark, rows), Counter(row[:2] for row in rows)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        input_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        actual = Counter((row["doc_id"], row["text"]) for row in collect_records(docs))
        assert docs.dtypes == input_docs.dtypes or name == "sharding"
        if name == "mixing":
            assert actual.keys() < remaining.keys() and max(actual.values()) > 1
        else:
            assert actual == remaining - Counter(dropped_by_stage.get(name, []))
        remaining = actual

    pipeline_output = corpus_pipeline.run(spark, data_dir)
    assert pipeline_output.columns[:5] == read_documents(spark, data_dir).columns
    assert (
        pipeline_output.select("doc_id", "shard", "slot")
        .exceptAll(docs.select("doc_id", "shard", "slot"))
        .isEmpty()
    )
    assert pipeline_output.count() == remaining.total()
