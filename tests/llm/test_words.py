"""Tests that the vectorised text helpers match plain Python string handling."""

import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from tallyhall.llm.words import iter_chunks, split_terms, split_words
from tests.llm.support import reference_split_words

TEXTS_STRATEGY = st.lists(
    st.text(" \t\n\x0b\x00aaAbb9.É🌱’\N{NO-BREAK SPACE}", max_size=60)
    | st.text("aab ", min_size=40)
)


@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts]).slice(1))
    expected = [word for text in texts for word in reference_split_words(text)]
    assert words.counts().tolist() == [
        len(reference_split_words(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, words.hashes(), strict=True)))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@given(TEXTS_STRATEGY)
def test_term_spans_use_code_point_offsets(texts):
    terms = split_terms(pa.array(texts, pa.string()))
    term_indices = terms.starts.argsort()
    expected = [
        (n, *match.span())
        for n, text in enumerate(texts)
        for match in regex.finditer(r"[\p{L}\p{N}]+", text)
    ]
    assert list(zip(*terms.spans(term_indices, term_indices), strict=True)) == expected


def test_chunking_does_not_split_rows():
    texts = ["a" * length for length in (0, 3, 3, 25, 1, 0, 9)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], size=8)
    ]
    assert len(chunks) > 1
    assert [text for chunk in chunks for text in chunk] == texts
