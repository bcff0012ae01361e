"""Quality filtering with heuristic rules and a likelihood ratio over hashed n-grams.

Two multinomial models are fitted over hashed unigrams and bigrams, one on trusted text and one on
the full raw corpus. A document's score is the mean log-likelihood ratio of its n-grams. Prose that
resembles the trusted text scores near 0; content common only in the raw corpus scores far lower.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yardcast.llm import ragged
from yardcast.llm.corpus import (
    Columns,
    map_texts,
    iter_text_slices,
    repartition_if_small,
)
from yardcast.llm.words import NON_WHITESPACE_CLASSES, Words, split_words, window_hashes
from yardcast.operators.frames import aggregate_by_key
from yardcast.operators.tasks import map_batches

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = "#*$%&|<>"
# A document fails if its typical n-gram is under 0.6 times as likely in trusted text as in raw.
MIN_LOG_RATIO = -0.5

RULE_METRICS_SCHEMA = {
    **dict.fromkeys(("n_words", "word_chars", "n_symbols"), "bigint"),
    **dict.fromkeys(("n_dup_lines", "n_repeat_words"), "bigint"),
    "base_failed": "boolean",
}
QUALITY_SCHEMA = {**RULE_METRICS_SCHEMA, "kept": "boolean", "log_ratio": "double"}

_HASH_BITS = 18
# Pseudocount for additive smoothing, which shrinks the ratios of rare n-grams towards 1.
_PRIOR_COUNT = 10
# Limits for plain prose: the maximum symbols per word and the maximum fraction of repeated words.
_PLAIN_NOISE, _PLAIN_REPEATS = 0.02, 0.2
# N-gram tokenization treats a run of punctuation as a separate token.
_TOKEN_CLASSES = NON_WHITESPACE_CLASSES + np.isin(
    np.arange(256), list(string.punctuation.encode())
)


def fit_log_ratios(
    raw_df: DataFrame, trusted_df: DataFrame | None = None
) -> np.ndarray:
    """Return the trusted-to-raw log-likelihood ratio of each hashed n-gram.

    Every document in both inputs is counted. If ``trusted_df`` is omitted, raw documents that pass
    strict plain-prose checks are used instead. If either side has no text, all log ratios are 0.
    """
    if trusted_df is None:
        counts_df = _count_ngrams(raw_df)
    else:
        raw_counts_df = _count_ngrams(raw_df).selectExpr(
            "ngram", "anywhere", "0L AS plain"
        )
        counts_df = raw_counts_df.union(
            _count_ngrams(trusted_df).selectExpr("ngram", "0L", "anywhere")
        )
    aggregated = aggregate_by_key(
        counts_df, ["ngram"], {"raw": "sum(anywhere)", "trusted": "sum(plain)"}
    ).toArrow()
    counts = np.zeros((2, 2**_HASH_BITS))
    counts[:, aggregated["ngram"].to_numpy()] = (
        aggregated["raw"].to_numpy(),
        aggregated["trusted"].to_numpy(),
    )
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(2**_HASH_BITS)
    raw_probs, trusted_probs = counts / totals + _PRIOR_COUNT / totals.min()
    return np.log(trusted_probs / raw_probs)


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = MIN_LOG_RATIO,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each row's full text, returning the ``keep`` and `QUALITY_SCHEMA` columns.

    Words are delimited by ASCII whitespace. A text fails the base rules if it has fewer than
    `MIN_WORDS` words or if over half of them belong to repeated trigrams. It is ``kept`` if it
    passes those rules and its ``log_ratio`` is at least ``min_log_ratio``. A null or empty text
    fails, with all counts and the log ratio set to 0.
    """
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def score_texts(texts: pa.Array) -> Columns:
        metrics = _compute_rule_metrics(texts)
        text_indices, ngrams = _hash_ngrams(texts)
        totals = np.bincount(text_indices, log_ratios_bc.value[ngrams], len(texts))
        means = totals / np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
        passes_filter = ~metrics["base_failed"] & (means >= min_log_ratio)
        return metrics | {"kept": passes_filter, "log_ratio": means}

    return map_texts(repartition_if_small(docs), score_texts, QUALITY_SCHEMA, keep)


def _count_ngrams(docs: DataFrame) -> DataFrame:
    """Count hashed n-grams per partition, both in all documents and in plain prose only."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_counts, prose_counts = np.zeros((2, 2**_HASH_BITS), np.int64)
        for _, texts in iter_text_slices(batches):
            text_indices, ngrams = _hash_ngrams(texts)
            all_counts += np.bincount(ngrams, minlength=len(all_counts))
            prose_counts += np.bincount(
                ngrams[_is_plain_prose(texts)[text_indices]],
                minlength=len(prose_counts),
            )
        seen = np.flatnonzero(all_counts)
        yield pa.record_batch(
            {"ngram": seen, "anywhere": all_counts[seen], "plain": prose_counts[seen]}
        )

    schema = dict.fromkeys(("ngram", "anywhere", "plain"), "bigint")
    return map_batches(
        repartition_if_small(docs).select("text"), count_partition, schema
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    tokens = split_words(texts, _TOKEN_CLASSES)
    text_indices = ragged.parent_indices(tokens.counts)
    unigrams = tokens.hashes()
    is_same_text = text_indices[1:] == text_indices[:-1]
    hashes = np.concatenate((unigrams, window_hashes(unigrams, 2)[is_same_text]))
    ngrams = (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    return np.concatenate((text_indices, text_indices[1:][is_same_text])), ngrams


def _is_plain_prose(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    symbol_counts = _count_bytes(texts, f"{SYMBOLS}!".encode())
    return (
        (words.counts >= MIN_WORDS)
        & (symbol_counts <= _PLAIN_NOISE * words.counts)
        & (_count_bytes(texts, string.ascii_uppercase.encode()) <= words.counts)
        & (_count_repeated_words(words) <= _PLAIN_REPEATS * words.counts)
    )


def _compute_rule_metrics(texts: pa.Array) -> Columns:
    words = split_words(texts)
    repeat_counts = _count_repeated_words(words)
    is_repetitive = 100 * repeat_counts > MAX_REPEAT_PERCENT * words.counts
    # Every UTF-8 character has exactly one byte that is not a continuation byte.
    leading_bytes = bytes(
        byte
        for byte in range(256)
        if NON_WHITESPACE_CLASSES[byte] and byte >> 6 != 0b10
    )
    return {
        "n_words": words.counts,
        "word_chars": _count_bytes(texts, leading_bytes),
        "n_symbols": _count_bytes(texts, SYMBOLS.encode()),
        "n_dup_lines": list(
            map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist())
        ),
        "n_repeat_words": repeat_counts,
        "base_failed": (words.counts < MIN_WORDS) | is_repetitive,
    }


def _count_bytes(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    ignored_bytes = bytes(range(256)).translate(None, target_bytes)
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return np.array(
        [len(text.translate(None, ignored_bytes)) for text in encoded], np.int64
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by a window that occurs more than once in that text."""
    text_indices = ragged.parent_indices(words.counts)
    starts = np.flatnonzero(
        text_indices[REPEAT_WINDOW - 1 :] == text_indices[: 1 - REPEAT_WINDOW]
    )
    window_ids = text_indices[starts]
    # Extend windows one word at a time, pruning each as soon as it is unique within its text.
    for offset in range(REPEAT_WINDOW):
        window_ids, _ = ragged.factorize(
            window_ids << 32 | words.codes[starts + offset]
        )
        duplicate_indices = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
        starts = starts[duplicate_indices]
        window_ids = window_ids[duplicate_indices]
    is_covered = np.zeros(len(text_indices), dtype=bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(text_indices[is_covered], minlength=len(words.counts))
