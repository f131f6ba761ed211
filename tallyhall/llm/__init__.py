"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame of documents with `doc_id` and `text`. Unless documented otherwise:

- Null text is treated as empty, and texts are never truncated.
- Reports have one row per input row, including duplicate rows and rows with a null id.
- Reports contain only their own columns, and filters return the input columns unchanged. Extra input columns
  can therefore have any name.
- Empty input produces empty output.

Words and n-grams are compared by their 64-bit hashes.
"""
