"""Test that sequence packing assigns each token to exactly one piece, with little padding."""

import subprocess
import sys
import zlib
from collections import Counter
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_column_by_key,
)
from yardcast.llm import cutting_stock, jobs, packing


def validate_sequence_lengths(pieces, doc_tokens):
    """Assert that pieces cover sequences and documents without gaps, and return each sequence's length."""
    sequence_lengths = Counter()
    doc_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == doc_lengths[piece.doc_id]
        doc_lengths[piece.doc_id] += piece.length
    assert doc_lengths == doc_tokens
    return [
        sequence_lengths[sequence_id] for sequence_id in range(len(sequence_lengths))
    ]


def test_column_generation_improves_on_greedy_solution():
    # Longest-first packing gives 5+5, 4+4+4 and 3+3+3+3 (130 sequences); 5+4+3 needs only 120.
    lengths = np.array([3, 4, 5])
    demand = np.array([120, 120, 120])
    solution = cutting_stock.choose_patterns(lengths, demand, 12)
    assert [(list(pattern), copies) for pattern, copies in solution] == [
        ([1, 1, 1], 120)
    ]


def test_lp_relaxation_matches_published_optimum():
    # Cutting-stock example from Chvatal, "Linear Programming", chapter 13, with demand scaled by 100.
    lengths = np.array([14, 31, 36, 45])
    demand = 100 * np.array([211, 395, 610, 97])
    patterns, amounts = cutting_stock.solve_relaxation(lengths, demand, 100)
    assert amounts.sum() == pytest.approx(45225)
    np.testing.assert_allclose(amounts @ patterns, demand)


@pytest.mark.parametrize("seed", range(12))
def test_lp_relaxation_matches_exhaustive_basis_search(seed):
    rng = np.random.default_rng(seed)
    lengths = np.sort(rng.choice(np.arange(5, 21), 3, replace=False))
    demand = rng.integers(10**6, 10**7, 3)
    feasible_patterns = [
        pattern
        for pattern in product(range(5), repeat=3)
        if 0 < pattern @ lengths <= 24
    ]
    bases = [
        basis
        for basis in np.array([*combinations(feasible_patterns, 3)])
        if round(np.linalg.det(basis))
    ]
    solutions = (np.linalg.solve(basis.T, demand) for basis in bases)
    optimum = min(amounts.sum() for amounts in solutions if amounts.min() > -1e-6)
    patterns, amounts = cutting_stock.solve_relaxation(lengths, demand, 24, gap=0)
    assert amounts.sum() == pytest.approx(optimum, rel=2e-6)
    np.testing.assert_allclose(amounts @ patterns, demand)


def test_slow_convergence_still_ends_within_optimality_gap():
    # Mid-sized lengths with no short ones to fill the gaps: the initial greedy solution wastes 3%.
    lengths = np.arange(15, 257)
    demand = (10**9 * np.exp(-(((lengths - 88) / 30) ** 2))).astype(np.int64) + 1
    num_sequences = sum(
        copies for _, copies in cutting_stock.choose_patterns(lengths, demand, 256)
    )
    assert num_sequences <= (1 + cutting_stock.GAP) * (lengths @ demand / 256) + len(
        lengths
    )


def test_layout_of_equal_lengths_is_independent_of_partitioning(spark):
    lengths_df = spark.range(300).selectExpr(
        "id AS doc_id", "100 + id % 3 * 150 AS doc_tokens"
    )
    single_partition_layout, multi_partition_layout = (
        sorted(packing.plan_layout(lengths_df.repartition(n)).collect()) for n in (1, 7)
    )
    assert single_partition_layout == multi_partition_layout


def test_choose_patterns_completes_after_fork():
    script = """
import subprocess, sys
import numpy as np
from yardcast.llm.cutting_stock import choose_patterns

subprocess.run([sys.executable, "-c", ""], preexec_fn=lambda: None)
choose_patterns(np.arange(1, 257), np.arange(1, 257), 256)
"""
    repo_root = Path(__file__).parents[2]
    subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, timeout=60, check=True
    )


@pytest.mark.parametrize("most", [2, 50, 10**10])
def test_rounded_patterns_meet_demand_exactly(most):
    lengths = np.arange(5, 129)
    demand = np.random.default_rng(most).integers(1, most + 1, len(lengths))
    solution = cutting_stock.choose_patterns(lengths, demand, 128)
    assert list(sum(pattern * copies for pattern, copies in solution)) == list(demand)
    assert all(pattern @ lengths <= 128 and copies > 0 for pattern, copies in solution)


def test_poorly_fitting_documents_are_split_instead_of_padded(spark):
    lengths_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id = 0, 4096L, 600L) AS doc_tokens"
    )
    sequence_lengths = validate_sequence_lengths(
        packing.plan_layout(lengths_df).collect(), dict(lengths_df.collect())
    )
    assert set(sequence_lengths[:-1]) == {1024} and 0 < sequence_lengths[-1] <= 1024


def test_assembled_sequences_preserve_tokens_and_are_padded(
    spark, vocabulary, tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(seed, 3 * seed) for seed in range(40)),
    ]
    pieces_df = packing.pack_documents(
        make_documents_df(spark, texts), vocabulary, capacity=64
    ).cache()
    sequences_by_id = {
        row.sequence_id: row
        for row in packing.assemble_sequences(pieces_df, capacity=64).collect()
    }
    tokens_by_doc = {doc_id: [] for doc_id in range(len(texts))}
    for piece in pieces_df.orderBy("start").collect():
        token_ids = np.frombuffer(sequences_by_id[piece.sequence_id].ids, "<u4")
        tokens_by_doc[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert list(tokens_by_doc.values()) == [
        [*tokenizer.encode(text or "").ids, 0] for text in texts
    ]
    for row in sequences_by_id.values():
        assert len(row.ids) == 4 * (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 64
        )


def test_job_packs_corpus_with_little_padding(spark, sample_dir, tokenizer):
    texts = read_column_by_key(sample_dir, "text")
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in texts.items()
    }
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    sequence_lengths = validate_sequence_lengths(
        pieces, {doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()}
    )
    assert max(sequence_lengths) == 1024 and np.mean(sequence_lengths) > 0.99 * 1024
    assert len(pieces) < 1.02 * sum(
        -(-len(token_ids) // 1024) for token_ids in tokens_by_doc.values()
    )
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4").tobytes())
