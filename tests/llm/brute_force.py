"""Brute-force reference implementations of the corpus operators, for small inputs."""

import hashlib
import math
import os
import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations, pairwise
from pathlib import Path

import xxhash
from tokenizers import Tokenizer

Texts = Mapping[int, str | None]

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_TOKEN_PATTERN = re.compile(
    r"[{0}]+|[^{0}\x20\x09-\x0D]+".format(re.escape(string.punctuation))
)
# Matches the seed used by Spark's xxhash64.
_SEED = 42
_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def load_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def find_duplicate_spans(
    texts: Texts, window: int = 50
) -> dict[int, list[tuple[int, int]]]:
    """Return each document's byte spans covered by windows that occur in an earlier document."""
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        mask = bytearray(len(data))
        for start, content in enumerate(windows):
            if content in seen:
                mask[start : start + window] = b"x" * window
        seen.update(windows)
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", mask)]
    return spans


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> list[bytes]:
    """Return the segments of a text that remain after removing the given byte spans."""
    data = (text or "").encode()
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = _WORD_PATTERN.findall(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def near_duplicate_groups(texts: Texts, width: int) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and the minimum id in its connected component.

    Compares all pairs and links those with a Jaccard similarity of at least 0.8.
    """
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    group_ids = {doc_id: doc_id for doc_id in texts}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if group_ids[a] == group_ids[b] or 5 * min(len(left), len(right)) < 4 * max(
            len(left), len(right)
        ):
            continue
        overlap = len(left & right)
        if overlap and 5 * overlap >= 4 * (len(left) + len(right) - overlap):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return {doc_id: (len(shingle_sets[doc_id]), group_ids[doc_id]) for doc_id in texts}


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """Find email, IP, card and phone spans by running regular expressions over the full text."""

    def is_valid(kind: str, value: str) -> bool:
        digits = re.findall("[0-9]", value)
        luhn_digits = "".join(
            str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in _PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def evaluate_quality_rules(text: str | None) -> dict[str, int | bool]:
    text = text or ""
    words = _WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if _WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": sum(count - 1 for count in Counter(lines).values()),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def mean_log_ratios(
    raw: Sequence[str | None], trusted: Sequence[str], prior: int
) -> list[float]:
    """Return each raw text's mean log-likelihood ratio over unhashed unigrams and bigrams."""

    def extract_ngrams(text: str | None) -> list:
        tokens = _TOKEN_PATTERN.findall(text or "")
        return [*tokens, *pairwise(tokens)]

    corpus_counts = [
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (trusted, raw)
    ]
    smoothing = prior / min(counts.total() for counts in corpus_counts)

    def log_ratio(ngram: str | tuple) -> float:
        p_trusted, p_raw = (
            counts[ngram] / counts.total() + smoothing for counts in corpus_counts
        )
        return math.log(p_trusted / p_raw)

    return [
        sum(map(log_ratio, ngrams)) / max(len(ngrams), 1)
        for ngrams in map(extract_ngrams, raw)
    ]


def terms(text: str | None) -> set[str]:
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def get_idf_band_terms(texts: Sequence[str | None]) -> set[str]:
    doc_freqs = Counter(term for text in texts for term in terms(text))
    return {
        term
        for term, count in doc_freqs.items()
        if 1.5 <= math.log(len(texts) / count) <= 9
    }


def compute_imatch_signatures(
    text: str | None, band_terms: set[str], subsets: Iterable[tuple[int, int]]
) -> list[str]:
    """Return a text's I-Match signatures: one for all its IDF-band terms, then one per subset."""

    def combine_hashes(hashes: Iterable[int]) -> int:
        state = _SEED
        for term_hash in hashes:
            state = xxhash.xxh64_intdigest(
                term_hash.to_bytes(8, "little", signed=True), state
            )
        return state

    digests = (
        xxhash.xxh64_digest(term.encode(), _SEED) for term in terms(text) & band_terms
    )
    term_hashes = sorted(
        int.from_bytes(digest, "big", signed=True) for digest in digests
    )
    full_hash = (
        combine_hashes(term_hashes)
        if term_hashes
        else xxhash.xxh64_intdigest((text or "").encode(), _SEED)
    )
    signatures, bit_offset = [f"{full_hash:X}"], 0
    for bits, count in subsets:
        for bucket in range(count):
            bucket_hashes = [
                term_hash
                for term_hash in term_hashes
                if (term_hash >> bit_offset) % 2**bits == bucket
            ]
            signatures.append(
                f"{combine_hashes(bucket_hashes) >> 32:X}" if bucket_hashes else ""
            )
        bit_offset += bits
    return signatures
