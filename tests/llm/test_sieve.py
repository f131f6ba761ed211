"""Tests that the Bloom filter has no false negatives and joins return the same rows for any lookup table size."""

from collections import Counter

import pytest

from tallyhall.llm import corpus, sieve
from tallyhall.llm.corpus import (
    get_labelled_texts,
    semi_join_documents,
    text_hash,
    anti_join_documents,
)
from tallyhall.llm.sieve import split_by_bloom_filter
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    prose,
    collect_records,
)
from tests.support import make_df

# Two texts share doc_id 3, but only one of them is in the lookup table.
CORPUS_ROWS = [
    *((doc_id, prose(doc_id, 5)) for doc_id in range(300)),
    (3, "another text"),
    *EDGE_CASE_ROWS,
]
LOOKUP_ROWS = [
    *CORPUS_ROWS[:300:3],
    (9000, None),
    (9100, prose("repeated")),
    (None, prose("no id")),
    (7777, "not in the corpus"),
]


def texts(docs) -> Counter:
    return Counter((row["doc_id"], row["text"]) for row in collect_records(docs))


@pytest.fixture(params=["broadcast", "sifted", "overfilled"])
def any_list_length(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", -1)
        monkeypatch.setattr(sieve, "CELLS", 1)
    if request.param == "overfilled":
        monkeypatch.setattr(corpus, "CAPACITY", -1)


@pytest.mark.parametrize(("filling", "let_through"), [(0.5, 1 / 40), (1, 1 / 3)])
def test_bloom_filter_has_no_false_negatives_and_expected_false_positive_rate(
    spark, monkeypatch, filling, let_through
):
    n_cells, n_docs = 200, 100_000
    n_keys = int(filling * n_cells * sieve.CAPACITY / sieve.CELLS)
    monkeypatch.setattr(sieve, "CELLS", n_cells)
    docs = spark.range(n_docs).selectExpr(
        "int(id) AS doc_id", "id AS cell", "id AS words"
    )
    candidates, non_matches = split_by_bloom_filter(
        docs, spark.range(n_keys).toDF("doc_id")
    )
    assert non_matches.filter(f"doc_id < {n_keys}").isEmpty()
    assert candidates.count() + non_matches.count() == n_docs
    assert (candidates.count() - n_keys) / (n_docs - n_keys) == pytest.approx(
        let_through, rel=0.3
    )


def test_semi_and_anti_joins_split_rows_exactly(spark, any_list_length):
    docs = documents(spark, CORPUS_ROWS)
    lookup = documents(spark, LOOKUP_ROWS * 2).select("doc_id", text_hash())
    unmatched = anti_join_documents(docs, lookup)
    matched = semi_join_documents(docs, lookup)
    assert unmatched.columns == matched.columns == docs.columns
    assert texts(unmatched) == Counter(
        row for row in CORPUS_ROWS if row not in LOOKUP_ROWS
    )
    assert texts(matched) == Counter(row for row in CORPUS_ROWS if row in LOOKUP_ROWS)
    assert texts(anti_join_documents(docs, lookup.limit(0))) == Counter(CORPUS_ROWS)
    assert anti_join_documents(docs.limit(0), lookup).isEmpty()


def test_label_is_joined_to_every_row_with_matching_doc_id(spark, any_list_length):
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(3, 1, 1), (4, 1, 0), (5, 1, 0), (5, 1, 1), (None, 1, 1), (9000, 1, 0)],
    )
    actual = collect_records(
        get_labelled_texts(documents(spark, CORPUS_ROWS), labels, "toxic")
    )
    assert sorted((row["doc_id"], row["label"]) for row in actual) == [
        (3, 1),
        (3, 1),
        (4, 0),
        (9000, 0),
    ]
