"""Encode texts as token ids with the tokenizers library inside a single Spark task.

The library processes about 1 MB/s. However, most words in a corpus are repeats, and a tokenizer that uses an
end-of-word suffix and discards whitespace encodes a word the same way in any context. For such tokenizers, each
distinct word is encoded once and texts are assembled from the cached ids. If the tokenizer also ends words before a
period or comma, these are split off as separate words, which greatly reduces the number of distinct words.
"""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhall.llm.words import to_list_array

# A full cache of words and their token ids uses about 80 MB.
WORD_CACHE_SIZE = 1 << 21
WORDS_PER_CALL = 1000
# A delimiter that rarely occurs in text. Batches that do contain it are re-encoded word by word.
SEPARATOR = "\x1a"
PUNCTUATION_MARKS = ".,"

TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_SPACING_PROBE = " It's  a\tTEST,\n\nof\x0bevery\x0ckind\r\n of 12 blanks . "
_PUNCTUATION_PROBE = "It's. A TEST, e.g., of... x.y,z,' n.5 end.!"


class Encoder:
    """Batch equivalent of `Tokenizer.encode(text, add_special_tokens=False)` with padding and truncation disabled."""

    def __init__(self, definition: str) -> None:
        # Avoid oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        full_text_ids = self._each([_SPACING_PROBE])
        per_word_ids = self._each(_SPACING_PROBE.split())
        # Added tokens are matched before pre-tokenization, so they could span two words or end mid-word.
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        preserves_word_boundaries = not any(
            token.isalpha() or any(map(str.isspace, token)) for token in added_tokens
        )
        self._separator = self._each([SEPARATOR]).flatten().to_numpy()
        has_boundary_markers = bool(suffix) and len(self._separator) == 1
        self.by_words = (
            has_boundary_markers
            and preserves_word_boundaries
            and full_text_ids.flatten().equals(per_word_ids.flatten())
        )
        if self.by_words:
            self._word_ends = np.array(
                [
                    token_id
                    for token, token_id in self._tokenizer.get_vocab().items()
                    if token.endswith(suffix)
                ]
            )
            probes = pa.array(
                [_PUNCTUATION_PROBE, *(f"a{token}." for token in added_tokens)]
            )
            self._cuts_marks = self._each(probes.to_pylist()).equals(
                self._each(_separate_punctuation(probes).to_pylist())
            )
            self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and their offsets: the start of each text, then the end of the last."""
        if not self.by_words:
            encoded = self._each(texts.to_pylist())
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()
        texts = texts.cast(pa.string())
        words = pc.ascii_split_whitespace(
            _separate_punctuation(texts) if self._cuts_marks else texts
        )
        dict_array = words.flatten().dictionary_encode()
        encoded = self._of_words(dict_array.dictionary).take(dict_array.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], TOKEN_IDS_TYPE)

    def _of_words(self, distinct_words: pa.Array) -> pa.ListArray:
        if len(self._words) > WORD_CACHE_SIZE:
            self._forget()
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        is_cache_miss = cache_indices < 0
        is_alpha = np.asarray(pc.utf8_is_alpha(distinct_words))
        for mask, encode_fn in (
            (is_cache_miss & is_alpha, self._together),
            (is_cache_miss & ~is_alpha, self._separated),
        ):
            words = distinct_words.filter(mask)
            cache_indices[mask] = len(self._words) + np.arange(len(words))
            batches = (
                words[start : start + WORDS_PER_CALL]
                for start in range(0, len(words), WORDS_PER_CALL)
            )
            self._ids = pa.concat_arrays([self._ids, *map(encode_fn, batches)])
            self._words = pa.concat_arrays([self._words, words])
        return self._ids.take(cache_indices)

    def _each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ],
            TOKEN_IDS_TYPE,
        )

    def _joined(self, words: pa.Array, delimiter: str) -> pa.Array:
        text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), delimiter
        )[0].as_py()
        return self._each([text + delimiter]).flatten()

    def _together(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words as one text and split on end-of-word tokens, since each word usually has just one."""
        ids = self._joined(words, " ")
        end_offsets = np.flatnonzero(np.isin(ids, self._word_ends, kind="table")) + 1
        return (
            to_list_array(np.append(0, end_offsets), ids)
            if len(end_offsets) == len(words)
            else self._each(words.to_pylist())
        )

    def _separated(self, words: pa.Array) -> pa.ListArray:
        """Encode non-alphabetic words delimited by `SEPARATOR`, since each may have any number of end-of-word tokens."""
        ids = self._joined(words, f" {SEPARATOR} ").to_numpy()
        separator_indices = np.flatnonzero(ids == self._separator)
        if len(separator_indices) != len(words):
            return self._each(words.to_pylist())
        return to_list_array(
            np.append(0, separator_indices - np.arange(len(separator_indices))),
            np.delete(ids, separator_indices),
        )


def _separate_punctuation(texts: pa.StringArray) -> pa.StringArray:
    """Insert a space before any of the `PUNCTUATION_MARKS` that directly follows an ASCII letter."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    mark_indices = (
        np.flatnonzero(
            np.logical_or.reduce(
                [data[1:] == mark for mark in PUNCTUATION_MARKS.encode()]
            )
        )
        + 1
    )
    prev_lowercase = data[mark_indices - 1] | 0x20
    mark_indices = mark_indices[
        (prev_lowercase >= ord("a")) & (prev_lowercase <= ord("z"))
    ]
    new_offsets = (offsets + np.searchsorted(mark_indices, offsets)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(texts),
        *map(pa.py_buffer, (new_offsets, np.insert(data, mark_indices, ord(" ")))),
    )
