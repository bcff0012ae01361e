"""Groups of near duplicates against a comparison of all pairs."""

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    replace_random_words,
    make_random_text,
    read_column_by_key,
)
from yardcast.llm import jobs, near_duplicates
from yardcast.llm.components import connected_components
from yardcast.llm.minhash import MinHashSimilarity
from yardcast.llm.near_duplicates import near_duplicate_groups, find_shared_buckets
from yardcast.sources.workspace import Workspace


def get_signature_symbols(similarity, texts):
    signatures = similarity.sketch(column(texts))["signature"]
    return np.array(signatures.to_pylist()).view(np.uint8)


def make_counting_similarity(spark):
    """Return a four-word shingle similarity and an accumulator counting its full set comparisons."""
    comparisons = spark.sparkContext.accumulator(0)

    class CountingSimilarity(MinHashSimilarity):
        def alike(self, left, right):
            comparisons.add(1)
            return super().alike(left, right)

    return CountingSimilarity(4), comparisons


def page(template_seed, page_id, num_unique_words):
    return " ".join(
        [
            make_random_text(template_seed, 240),
            *(f"w{page_id}x{n}" for n in range(num_unique_words)),
        ]
    )


def test_signature_mismatch_rate_estimates_jaccard_distance():
    similarity = MinHashSimilarity(shingle_words=1)
    mismatch_rates = []
    for pair_id in range(300):
        words = [f"w{pair_id}x{n}" for n in range(100)]
        left, right = get_signature_symbols(
            similarity, [" ".join(words[:90]), " ".join(words[10:])]
        )
        mismatch_rates.append((left != right).mean())
    assert np.mean(mismatch_rates) == pytest.approx(0.2, abs=0.01)
    assert np.std(mismatch_rates) == pytest.approx(np.sqrt(0.2 * 0.8 / 160), rel=0.2)
    assert MinHashSimilarity().miss_chance < 1e-6


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_index_finds_all_pairs_within_hamming_radius(spark, chunk_errors):
    similarity = MinHashSimilarity(chunks=4, chunk_errors=chunk_errors)
    rng = np.random.default_rng(1)
    rows = [(0, [0] * 4)]
    for doc_id in range(1, 200):
        # Worst case: mismatches are spread evenly across chunks. Even IDs exceed the radius by one.
        positions = np.argsort(rng.random((4, 8))) + 8 * rng.permutation(4)[:, None]
        signature = np.zeros(32, np.uint8)
        signature[positions.T.ravel()[: similarity.radius + 1 - doc_id % 2]] = (
            rng.integers(1, 256)
        )
        rows.append((doc_id, signature.view("<i8").tolist()))
    signatures_df = spark.createDataFrame(
        rows, "doc_id bigint, signature array<bigint>"
    )
    candidates_df = find_shared_buckets(
        signatures_df, similarity, Workspace.open(spark)
    ).filter("leader = 0")
    assert {row.doc_id for row in candidates_df.collect()} == {0, *range(1, 200, 2)}


def test_connected_components_on_path_and_star_graphs(spark):
    path = np.random.default_rng(2).permutation(24).tolist()
    edges = [*zip(path, path[1:]), *((100, 101 + n) for n in range(5)), (105, 99)]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node bigint, parent bigint"
    )
    actual = dict(
        connected_components(edges_df, Workspace.open(spark), "links").collect()
    )
    assert actual == dict.fromkeys(range(1, 24), 0) | dict.fromkeys(range(100, 106), 99)


def test_groups_spanning_multiple_blocks_match_brute_force(spark):
    base = make_random_text(0, 150)
    passage = make_random_text(1, 80)
    words = make_random_text(2, 104).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É a",
        "é a",
        "a b a",
        "a b",
        base.upper(),
    ]
    # Many variants near the similarity threshold, some above it and some just below.
    texts += [replace_random_words(base, seed, 1 + seed % 5) for seed in range(120)]
    texts += [f"{passage} {make_random_text(seed, seed)}" for seed in range(10, 40)]
    # 100, 80, 64 and 51 shingles: two pairs at exactly 80% similarity and one just below.
    texts += [" ".join(words[:count]) for count in (104, 84, 68, 55)]
    texts += [
        make_random_text(3, 30_000),
        replace_random_words(make_random_text(3, 30_000), 0, 300),
        "same " * 5,
        "same " * 9999,
    ]
    texts_by_id = dict(
        zip(np.random.default_rng(3).permutation(len(texts)).tolist(), texts)
    )
    rows = near_duplicate_groups(
        make_documents_df(spark, texts_by_id), block_bytes=16_000
    ).collect()
    assert {row[0]: row[1:3] for row in rows} == brute_force.near_duplicate_groups(
        texts_by_id, 5
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_second_pass_finds_pairs_missed_by_first_pass(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_FIRST_BUCKETS", 1)
    monkeypatch.setattr(near_duplicates, "_FIRST_MISSES", 1)
    words = [f"w{n}" for n in range(700)]
    # A path graph in which every edge is required and exactly at the threshold: 80 of 100 shingles.
    texts = [" ".join(words[start : start + 94]) for start in range(0, 600, 10)]
    texts += [
        replace_random_words(make_random_text(seed % 3, 150), seed, 1 + seed % 5)
        for seed in range(150)
    ]
    texts_by_id = dict(
        zip(np.random.default_rng(4).permutation(len(texts)).tolist(), texts)
    )
    rows = near_duplicate_groups(
        make_documents_df(spark, texts_by_id), block_bytes=8000
    ).collect()
    assert {row[0]: row[1:3] for row in rows} == brute_force.near_duplicate_groups(
        texts_by_id, 5
    )


def test_skips_comparing_pages_that_only_share_a_template(spark):
    similarity, comparisons = make_counting_similarity(spark)
    # The first 1,000 pages have too much unique text to match. The rest can only match a shorter page.
    texts = [page(0, n, 60) for n in range(1000)] + [
        page(1, n, 35) for n in range(1000, 2000)
    ]
    texts += [
        replace_random_words(texts[7], 0, 2),
        page(2, 0, 0),
        page(2, 5000, 35),
        page(2, 5001, 59),
    ]
    rows = (
        near_duplicate_groups(make_documents_df(spark, texts), similarity)
        .filter("NOT kept")
        .collect()
    )
    assert {row.doc_id: row.component_id for row in rows} == {
        2000: 7,
        2002: 2001,
        2003: 2001,
    }
    assert 3 <= comparisons.value < 30


def test_templated_page_revisions_need_few_comparisons(spark):
    similarity, comparisons = make_counting_similarity(spark)
    texts = [f"{page(0, n // 2, 60)} revision{n}" for n in range(2000)]
    rows = near_duplicate_groups(make_documents_df(spark, texts), similarity).collect()
    assert {row.doc_id: row.component_id for row in rows} == {
        n: n - n % 2 for n in range(2000)
    }
    assert comparisons.value < 20 * len(texts)


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force.near_duplicate_groups(
        read_column_by_key(sample_dir, "text"), 4
    )
    assert {
        row[0]: row[1:3] for row in jobs.near_duplicates(spark, sample_dir).collect()
    } == expected
