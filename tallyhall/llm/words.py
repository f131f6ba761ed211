"""Vectorized tokenization of text batches into flat arrays of 64-bit hashes. These helpers run inside Spark tasks."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps `separators` to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
_PUNCTUATION_TABLE = _build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.view(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment, given the lengths of consecutive segments."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    is_nonempty = np.diff(bounds) > 0
    nonempty_sums = np.add.reduceat(values, bounds[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about `size` bytes of `text`, to bound task memory."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(find_run_bounds(cumulative_bytes // size)):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts concatenated in `data` at byte offsets `origins`. Text i has words `bounds[i]` to `bounds[i + 1]`."""

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.origins)), self.counts())

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first `prefix_bytes` bytes, by summing the hashes of its 8-byte blocks."""
        lengths = np.clip(self.ends - self.starts, 0, prefix_bytes)
        hashes = self._piece_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        block_offsets = 8 * (segment_positions(extra_blocks) + 1)
        block_hashes = self._piece_hashes(
            self.starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        )
        hashes[long_words] += segment_sums(block_hashes, counts_to_bounds(extra_blocks))
        return hashes

    def _piece_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        blocks = uint64_view[starts] & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)

    def spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and the start and end code point offsets of each inclusive word range."""
        text_ids = np.searchsorted(self.bounds, first_words, side="right") - 1
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start, start, end = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (
                self.origins[text_ids],
                self.starts[first_words],
                self.ends[last_words],
            )
        )
        return text_ids, start - text_start, end - text_start


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, keeping punctuation and lowercasing ASCII letters."""
    return _split(texts, _WHITESPACE_TABLE)


def split_alphanumerics(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into runs of digits, letters and any non-ASCII characters, lowercasing ASCII letters."""
    return _split(texts, _PUNCTUATION_TABLE)


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase runs of Unicode letters and digits, dropping punctuation."""
    return _split(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
        ),
        _PUNCTUATION_TABLE,
    )


def _split(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    # Space padding delimits the first and last words and keeps the 8-byte read of any word's last block in bounds.
    joined = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8])
    data = np.frombuffer(joined.translate(translation_table), np.uint8)
    text_offsets = counts_to_bounds(pc.binary_length(texts).to_numpy() + 1) + 1
    in_word = data != ord(" ")
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    return TokenizedTexts(
        data, text_offsets[:-1], starts, ends, np.searchsorted(starts, text_offsets)
    )
