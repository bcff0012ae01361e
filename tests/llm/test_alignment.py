"""Test token alignment against a brute-force alignment of the reference tokenizers' output."""

import os
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_column_by_key,
)
from yardcast.llm import alignment, jobs, ragged
from yardcast.llm.csr import CsrMatrix
from yardcast.llm.tokenizer_pair import DEFAULT_PIECES_FILE, TokenizerPair
from yardcast.sources.workspace import Workspace

TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "ends in a blank ",
    "  blanks   all around  ",
    "the model's own ▁ mark is respelt",
    "<s> </s> <unk> <0x41> are plain text",
    "a" * 3000 + " " * 100 + "=" * 999,
    make_random_text(1, 40),
    make_random_text(1, 40),
]


class ReferenceAlignment:
    """Reference implementation that runs both tokenizers on full texts and aligns byte by byte."""

    def __init__(self):
        self.a = brute_force.load_tokenizer()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(
            str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_PIECES_FILE))
        )

    def tokens(self, text):
        """Return the token ids and token byte lengths from each tokenizer."""
        if text:
            a = self.a.encode(" " + text, add_special_tokens=False)
            b = self.b.encode(text)
            pieces = [self.piece_bytes(token_id) for token_id in b]
            if b"".join(pieces) == f" {text}".encode():
                return (a.ids, list(map(len, a.tokens))), (b, list(map(len, pieces)))
        return ([], []), ([], [])

    def piece_bytes(self, token_id):
        piece = self.b.id_to_piece(token_id)
        is_byte = self.b.is_byte(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    def align(self, text):
        """Return both id lists, the byte overlap per position pair, and each group's positions."""
        (a, a_sizes), (b, b_sizes) = self.tokens(text)
        byte_to_token = [
            [pos for pos, size in enumerate(s) for _ in range(size)]
            for s in (a_sizes, b_sizes)
        ]
        boundaries = sorted({0} | set(accumulate(a_sizes)) & set(accumulate(b_sizes)))
        groups = [
            [sorted(set(positions[i:j])) for positions in byte_to_token]
            for i, j in zip(boundaries, boundaries[1:])
        ]
        return a, b, Counter(zip(*byte_to_token)), groups

    def report(self, texts):
        aligned = {doc_id: self.align(text) for doc_id, text in texts.items()}
        links = {
            doc_id: [(a[i], b[j]) for i, j in overlaps]
            for doc_id, (a, b, overlaps, _) in aligned.items()
        }
        counts = Counter(
            pair for doc_links in links.values() for pair in set(doc_links)
        )
        max_counts = defaultdict(int)
        for (a_id, _), count in counts.items():
            max_counts[a_id] = max(max_counts[a_id], count)
        for doc_id, (a, b, _, groups) in aligned.items():
            serialized = ";".join(
                "|".join(
                    ",".join(str(ids[pos]) for pos in positions)
                    for ids, positions in zip((a, b), group)
                )
                for group in groups
            )
            yield (
                doc_id,
                *map(len, (a, b, groups, links[doc_id])),
                sum(counts[pair] == max_counts[pair[0]] for pair in links[doc_id]),
                sum(counts[pair] for pair in links[doc_id]),
                serialized and brute_force.sha256(serialized),
                sum(
                    len(a_positions) * len(b_positions)
                    for a_positions, b_positions in groups
                ),
            )


@pytest.fixture(scope="module")
def plain():
    return ReferenceAlignment()


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.load()


@pytest.fixture(scope="module")
def tokens(spark, pair):
    docs = make_documents_df(spark, TEXTS).selectExpr(
        "*", "1 AS a_ids", "2 AS groups", "3 AS count"
    )
    return Workspace.open(spark).save(
        "tokens", alignment.tokenize(docs, pair).coalesce(1)
    )


@pytest.mark.parametrize("block_work", [1, 7, 10**6])
def test_sparse_matmul_matches_dense(block_work):
    left, right = np.random.default_rng(0).random((2, 30, 20)) < 0.1
    left_csr, right_csr = (
        CsrMatrix(ragged.counts_to_offsets(m.sum(1)), m.nonzero()[1], 20)
        for m in (left, right)
    )
    rows, columns, values = map(
        np.concatenate, zip(*left_csr.times(right_csr.transposed(), block_work))
    )
    dense = left.astype(int) @ right.T
    np.testing.assert_equal(
        (rows, columns, values), (*dense.nonzero(), dense[dense > 0])
    )


def test_report_matches_reference_on_typical_edge_case_and_long_texts(
    spark, plain, tiny_dir, tmp_path
):
    texts = read_column_by_key(tiny_dir, "text") | dict(
        enumerate([*TEXTS, make_random_text(2, 90_000)], 2**40)
    )
    docs = make_documents_df(spark, texts)
    invalid_keys_df = make_documents_df(spark, {None: "no id", 2**40 + 4: TEXTS[4]})
    docs.union(invalid_keys_df).write.parquet(str(tmp_path / "documents.parquet"))
    actual = jobs.token_alignments(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual)) == sorted(plain.report(texts))
    assert sum(row.n_a == 0 for row in actual) == 3


def test_token_links_match_reference_by_overlap_and_by_group(plain, pair, tokens):
    overlap_links, group_links = [], []
    for doc_id, (a, b, overlaps, groups) in enumerate(map(plain.align, TEXTS)):
        overlap_links += [
            (doc_id, i, j, a[i], b[j], size) for (i, j), size in overlaps.items()
        ]
        group_links += [
            (doc_id, i, j, a[i], b[j], 1)
            for group in groups
            for i, j in product(*group)
        ]
    assert sorted(alignment.token_links(tokens, pair).collect()) == overlap_links
    assert (
        sorted(alignment.token_links(tokens, pair, by_group=True).collect())
        == group_links
    )
    assert len(group_links) > len(overlap_links)


@pytest.mark.parametrize("broadcast_pairs", [0, 60])
def test_link_support_includes_pairs_beyond_broadcast_limit(
    spark, plain, pair, tokens, broadcast_pairs
):
    counts_df = Workspace.open(spark).save(
        "counts", alignment.link_counts(tokens, pair)
    )
    assert counts_df.count() > 2 * broadcast_pairs
    actual = alignment.link_support(tokens, pair, counts_df, broadcast_pairs).collect()
    assert sorted(actual) == [
        (row[0], *row[4:7]) for row in plain.report(dict(enumerate(TEXTS)))
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no tokens"])
def test_corpus_without_tokens_returns_zero_counts(spark, tmp_path, texts):
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = jobs.token_alignments(spark, str(tmp_path)).collect()
    assert sorted(actual) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "", 0) for doc_id in range(len(texts))
    ]
