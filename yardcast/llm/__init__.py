"""Text corpus preprocessing for language-model training.

Each operator takes a DataFrame with ``doc_id`` and ``text``, and ignores any columns it does not
reference. Null text is treated as an empty string, and empty input produces empty output.

Operators that process each text independently return a result for every input row, including
duplicates and rows with a null id. Operators that relate documents by id first apply
`corpus.deduplicate_by_key`.

Nothing outside this package depends on it.
"""
