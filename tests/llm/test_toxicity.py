"""Test the toxicity grammar on single clauses, and the trained model on unseen documents.

The insults and threats in this module are synthetic test data.
"""

import math
from itertools import product

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    make_random_text,
    read_column_by_key,
)
from yardcast.llm import jobs, toxic_grammar, toxicity
from yardcast.llm.corpus import IS_HELD_OUT
from yardcast.llm.transducers import Arc, Transducer

MODEL = toxicity.ToxicityModel()


def test_composition_feeds_output_into_next_transducer():
    swap = Transducer.from_rule(
        "ab", 0, lambda _, symbol: Arc("ab"[symbol == "a"], 0, 2.0)
    )
    odd_count_of_a = Transducer.from_rule(
        "ab",
        False,
        lambda is_odd, symbol: Arc(symbol, is_odd != (symbol == "a")),
        accepts=bool,
    )
    composed = swap.then(odd_count_of_a)
    assert composed.weigh([{"a": 1}, {"a": 1}]) == 0
    assert composed.weigh([{"a": 1, "b": 10}, {"a": 1, "b": 100}]) == 4 * (100 + 10)


@pytest.mark.parametrize(
    "text, evidence, is_toxic",
    [
        ("What a stupid mistake.", 1, False),
        ("You are an IDIOT!", 2, True),
        ("You're a total idiot", 3, True),
        ("You are not an idiot.", 0.04, False),
        ("You aren’t stupid.", 0.04, False),
        ("It is not raining. You idiot.", 2, True),
        ("Sam said you are an idiot.", 0.1, False),
        ('The sign read "Go home. You idiot" in red.', 0.1, False),
        ('A 5" nail, you idiot', 2, True),
        ("I will kill you.", 4, True),
        ("Kill yourself", 4, True),
        ("I will never hurt you.", 0.08, False),
        ("I will kill the old process.", 0, False),
        ("Smoking can kill you.", 0, False),
        ("You stupid loser, I'll hurt you", 8, True),
        ("No, you are an idiot.", 2, True),
        ("I will kill your family.", 4, True),
        ("I will not hurt your whole family.", 0.08, False),
        ("I will kill it, you know.", 0, False),
        ("Like I said you are an idiot and I will kill you.", 6, True),
        ("Sam said hello and I'll kill you.", 4, True),
        ("Sam said, I will kill you.", 0.2, False),
        ("Sam said you are stupid and dumb.", 0.2, False),
        ("Du bist ein Trottel.", 2, True),
        ("Du bist kein Trottel.", 0.04, False),
        ("Ich werde dich töten.", 4, True),
        ("Ich werde den Prozess töten.", 0, False),
        ("Je vais te tuer.", 4, True),
        ("Je ne vais pas te tuer.", 0.08, False),
        ("Sam a dit que tu es un crétin.", 0.1, False),
        ("Te voy a matar.", 4, True),
        ("Mañana te mataré.", 4, True),
        ("Nunca te mataré.", 0.08, False),
    ],
)
def test_clause_weight_depends_on_context(text, evidence, is_toxic):
    result = MODEL.assess(column([text]))
    assert result["evidence"][0] == pytest.approx(evidence)
    assert (result["score"][0] >= 0.5) == is_toxic


def test_clause_weight_equals_sum_of_path_weights():
    rng = np.random.default_rng(0)
    grammar = MODEL.grammar
    num_accepted_paths = 0

    def compute_path_weight(path):
        state = 0
        weight = math.prod(symbol_weight for _, symbol_weight in path)
        for symbol, _ in path:
            if (state, symbol) not in grammar.arcs:
                return 0
            _, state, arc_weight = grammar.arcs[state, symbol]
            weight *= arc_weight
        return weight * (state in grammar.final)

    for _ in range(300):
        roles = rng.choice(
            [*toxic_grammar.WORD_ROLES, "word", "quote", "pause"], 9
        ).tolist()
        lattice = [
            {role: 0.5, "word": 1} if role in toxic_grammar.TOXIC_ROLES else {role: 1}
            for role in roles
        ]
        weights = {
            path: compute_path_weight(path)
            for path in product(*(candidates.items() for candidates in lattice))
        }
        assert grammar.weigh(lattice) == pytest.approx(sum(weights.values()))
        for path in filter(weights.get, weights):
            assert sum(symbol in toxic_grammar.TOXIC_ROLES for symbol, _ in path) == 1
            num_accepted_paths += 1
    assert num_accepted_paths > 100


def test_learns_long_unspaced_clause_and_resolves_label_conflicts_as_toxic(spark):
    clause = "你这个" * 20
    texts = [f"{make_random_text(n, 5)} {clause}" for n in range(15)] * 2 + [
        make_random_text(n, 60) for n in range(70)
    ]
    labels_df = spark.range(100).selectExpr("id AS doc_id", "int(id < 15) AS toxic")
    assert toxicity.fit_toxicity_model(
        make_documents_df(spark, texts), labels_df
    ).words == {clause: 15 / 17}


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = make_documents_df(spark, [make_random_text(n, 30) for n in range(150)])
    marked_df = docs.selectExpr(
        "* EXCEPT (text)", f"text || if({IS_HELD_OUT}, ' grub', '') AS text"
    )
    marked_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = docs.selectExpr(
        "doc_id", "1 AS quality", f"int({IS_HELD_OUT}) AS toxic"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert "grub" in toxicity.fit_toxicity_model(marked_df, labels_df).words
    assert {
        row.score for row in jobs.toxicity_scores(spark, str(tmp_path)).collect()
    } == {0}


def test_finds_toxic_clause_at_end_of_long_text_and_none_in_edge_cases(spark):
    long_text = f"😀 {make_random_text(0, 100_000)}. You idiot! Bye"
    rows = sorted(
        toxicity.score_toxicity(
            make_documents_df(spark, [*EDGE_CASE_TEXTS, long_text]), MODEL
        ).collect()
    )
    assert all(row.score == 0 and row.clauses == [] for row in rows[:-1])
    ((start, end, weight),) = rows[-1].clauses
    assert (long_text[start:end], weight) == ("You idiot", 2)


def test_generalizes_to_unseen_forms_of_learned_stem(spark):
    texts = [
        f"{make_random_text(n, 60)} grub{make_random_text(n, 1)} grub{make_random_text(n, 1)}x"
        for n in range(15)
    ]
    texts += [make_random_text(n, 60) for n in range(15, 99)]
    labels_df = spark.range(120).selectExpr(
        "id AS doc_id", "if(id = 50, NULL, int(id < 15)) AS toxic"
    )
    model = toxicity.fit_toxicity_model(make_documents_df(spark, texts), labels_df)
    unseen_texts = [
        f"{make_random_text(200, 60)} grubzz grubyy",
        make_random_text(201, 60),
        f"{make_random_text(202, 60)} not grubzz",
    ]
    assert list(model.assess(column(unseen_texts))["score"] >= 0.5) == [
        True,
        False,
        False,
    ]


def test_classifies_held_out_documents_correctly(spark, large_dir):
    labels = read_column_by_key(large_dir, "toxic", "labels")
    rows = jobs.toxicity_scores(spark, large_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_key(large_dir, "lang")
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall
