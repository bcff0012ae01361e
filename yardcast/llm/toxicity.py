"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

Labels are used to learn two things: additional insult words and stems, in any language, and a
calibration that maps matched weight and text length to a toxicity probability. Without labels, the
built-in lexicon and a default calibration are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from yardcast.llm import ragged
from yardcast.llm.corpus import Columns, map_texts, repartition_if_small
from yardcast.llm.insult_lexicon import fit_insult_lexicon
from yardcast.llm.toxic_grammar import (
    INSULT,
    TOXIC_ROLES,
    PAUSE,
    QUOTE,
    WORD,
    WORD_ROLES,
    attack_grammar,
)
from yardcast.llm.transducers import Transducer
from yardcast.llm.words import PositionedWords, split_letter_words
from yardcast.operators.frames import aggregate_by_key
from yardcast.operators.groups import lookup_join
from yardcast.operators.tasks import broadcast_by_value
from yardcast.sources.workspace import Workspace

SAMPLE_DOCUMENTS = 20_000

TOXICITY_SCHEMA = {
    "score": "double",
    "n_words": "bigint",
    "evidence": "double",
    "clauses": "array<struct<start: bigint, end: bigint, weight: double>>",
}

_ROLE_BY_WORD = {
    word: role for role, words in WORD_ROLES.items() for word in words.split()
}
_CLAUSE_TERMINATORS = ".!?;\n。！？"
_PAUSE_MARKS = ",:–—，、"
_QUOTE_MARKS = '"“”„«»'
# Logistic regression coefficients: intercept, log evidence and log length. With these defaults, one
# targeted insult makes a sentence toxic, while a full page needs several.
_DEFAULT_CALIBRATION = (7.5, 3.0, -2.0)
_CALIBRATION_L2_PENALTY = 0.5
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity scorer made of a grammar, a weighted insult lexicon and a score calibration."""

    words: Mapping[str, float] = field(default_factory=dict)
    # Stems are prefixes that match only strictly longer words.
    stems: Mapping[str, float] = field(default_factory=dict)
    calibration: Sequence[float] = _DEFAULT_CALIBRATION
    grammar: Transducer = field(default_factory=attack_grammar)

    def assess(self, texts: pa.Array) -> Columns:
        """Score each text and return the `TOXICITY_SCHEMA` columns."""
        tokens = split_letter_words(texts)
        starts, stops, weights = self._match_clauses(tokens)
        text_indices = (
            tokens.text_starts.searchsorted(tokens.starts[starts], side="right") - 1
        )
        text_offsets = tokens.text_starts[text_indices]
        fields = [
            tokens.starts[starts] - text_offsets,
            tokens.ends[stops - 1] - text_offsets,
            weights,
        ]
        clauses = pa.StructArray.from_arrays(fields, ["start", "end", "weight"])
        evidence = np.bincount(text_indices, weights, len(texts)).astype(float)
        probs = _predict_probability(
            _build_calibration_features(evidence, tokens.words.counts), self.calibration
        )
        return {
            "score": np.where(evidence > 0, probs, 0),
            "n_words": tokens.words.counts,
            "evidence": evidence,
            "clauses": ragged.to_list_array(
                clauses, text_indices.searchsorted(np.arange(len(texts) + 1))
            ),
        }

    def _match_clauses(
        self, tokens: PositionedWords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and exclusive stop word indices and weight of each matched clause."""
        tag_sets, term_tag_ids = self._readings(
            tokens.words.vocabulary.cast(pa.large_string())
        )
        word_tag_ids = term_tag_ids[tokens.words.codes]
        is_quoted = _quoted_word_mask(tokens)
        has_toxic_role = np.array(
            [not tags.keys().isdisjoint(TOXIC_ROLES) for tags in tag_sets]
        )
        follows_pause = np.zeros(len(tokens.starts) + 1, dtype=bool)
        follows_pause[
            tokens.starts.searchsorted(_find_char_positions(tokens, _PAUSE_MARKS))
        ] = True
        # Skip clauses without a toxic word, since the grammar has no accepting path for them.
        starts, stops = _find_clause_bounds(
            tokens, np.flatnonzero(has_toxic_role[word_tag_ids])
        )
        weights, follows_pause[starts] = np.zeros(len(starts)), False
        for i, clause in enumerate(map(slice, starts, stops)):
            lattice, prev_in_quotes = [], False
            clause_columns = (
                column[clause].tolist()
                for column in (word_tag_ids, follows_pause, is_quoted)
            )
            for tag_id, after_pause, in_quotes in zip(*clause_columns):
                lattice += [{PAUSE: 1.0}] * after_pause
                lattice += [{QUOTE: 1.0}] * (in_quotes != prev_in_quotes) + [
                    tag_sets[tag_id]
                ]
                prev_in_quotes = in_quotes
            weights[i] = self.grammar.weigh(lattice)
        return starts[weights > 0], stops[weights > 0], weights[weights > 0]

    def _readings(
        self, vocabulary: pa.Array
    ) -> tuple[list[dict[str, float]], np.ndarray]:
        """Return the weighted sets of role tags and each vocabulary term's index into them."""
        insult_weights = _lookup_weights(vocabulary, self.words)
        term_lengths = pc.utf8_length(vocabulary).to_numpy()
        for stem_length in set(map(len, self.stems)):
            stem_weights = _lookup_weights(
                pc.utf8_slice_codeunits(vocabulary, 0, stem_length), self.stems
            )
            insult_weights = np.maximum(
                insult_weights, stem_weights * (term_lengths > stem_length)
            )
        has_role = _lookup_weights(vocabulary, dict.fromkeys(_ROLE_BY_WORD, 1.0))

        tagged_indices = np.flatnonzero(insult_weights + has_role)
        tag_sets = [{WORD: 1.0}]
        for word, weight in zip(
            vocabulary.take(tagged_indices).to_pylist(),
            insult_weights[tagged_indices].tolist(),
        ):
            role = _ROLE_BY_WORD.get(word)
            if role in TOXIC_ROLES:
                tag_sets.append({WORD: 1.0, role: 1.0})
            else:
                tag_sets.append({role: 1.0} if role else {WORD: 1.0, INSULT: weight})
        term_tag_ids = np.zeros(len(vocabulary), np.int64)
        term_tag_ids[tagged_indices] = np.arange(1, len(tag_sets))
        return tag_sets, term_tag_ids


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_DOCUMENTS
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` label is 0 or 1, ignoring other labels.

    At most ``sample_size`` documents are sampled, by a hash of the id. Identical texts are
    deduplicated and treated as toxic if any copy is labelled toxic.
    """
    valid_labels = labels.select("doc_id", "toxic").filter("toxic IN (0, 1)")
    doc_labels = aggregate_by_key(
        valid_labels,
        ["doc_id"],
        {"toxic": "int(max(toxic))", "turn": "xxhash64(doc_id)"},
    )
    with Workspace.scratch(docs.sparkSession) as workspace:
        sampled_labels = workspace.save(
            "chosen", doc_labels.orderBy("turn", "doc_id").limit(sample_size)
        )
        labelled_docs = lookup_join(
            docs.select("doc_id", "text"), sampled_labels, ["doc_id"]
        )
        unique_docs = aggregate_by_key(
            labelled_docs, ["text"], {"doc_id": "min(doc_id)", "toxic": "max(toxic)"}
        )
        sample = workspace.settle("sample", unique_docs)
        model = ToxicityModel(
            *fit_insult_lexicon(repartition_if_small(sample), workspace)
        )
        scored_docs = score_toxicity(sample, model, keep=["toxic"]).filter(
            "evidence > 0"
        )
        calibration_data = scored_docs.select("evidence", "n_words", "toxic").toArrow()
    sorted_data = calibration_data.sort_by(
        [(name, "ascending") for name in calibration_data.column_names]
    )
    evidence, n_words, toxic = (column.to_numpy() for column in sorted_data.columns)
    return replace(
        model,
        calibration=_fit_calibration(
            _build_calibration_features(evidence, n_words), toxic
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each document's full text, returning the ``keep`` and `TOXICITY_SCHEMA` columns.

    ``clauses`` holds the matched clauses as code point offsets with exclusive ends, and
    ``evidence`` is the sum of their weights. ``score`` is between 0 and 1, and is 0 when nothing
    matches, including for null or empty text. Even a very long text is processed by a single task.
    """
    broadcast_model = broadcast_by_value(docs.sparkSession, model)
    return map_texts(
        repartition_if_small(docs),
        lambda texts: broadcast_model.value.assess(texts),
        TOXICITY_SCHEMA,
        keep,
    )


def _lookup_weights(words: pa.Array, weights: Mapping[str, float]) -> np.ndarray:
    indices = pc.index_in(words, pa.array(list(weights), words.type)).fill_null(
        len(weights)
    )
    return np.array([*weights.values(), 0.0])[indices.to_numpy()]


def _find_char_positions(tokens: PositionedWords, characters: str) -> np.ndarray:
    return np.flatnonzero(
        np.logical_or.reduce([tokens.points == ord(c) for c in characters])
    )


def _find_clause_bounds(
    tokens: PositionedWords, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop word indices of clauses containing any given word."""
    ends = _find_char_positions(tokens, _CLAUSE_TERMINATORS)
    end_indices = np.unique(ends.searchsorted(tokens.starts[word_indices]))
    return tokens.starts.searchsorted(
        ends[end_indices - 1]
    ), tokens.starts.searchsorted(ends[end_indices])


def _quoted_word_mask(tokens: PositionedWords) -> np.ndarray:
    """Return a mask of the words enclosed by a pair of quotation marks on the same line."""
    quote_positions = _find_char_positions(tokens, _QUOTE_MARKS)
    _, quotes_per_line = np.unique(
        _find_char_positions(tokens, "\n").searchsorted(quote_positions),
        return_counts=True,
    )
    is_paired = ragged.local_indices(quotes_per_line) < np.repeat(
        quotes_per_line - quotes_per_line % 2, quotes_per_line
    )
    return quote_positions[is_paired].searchsorted(tokens.starts) & 1 == 1


def _build_calibration_features(
    evidence: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    return np.stack(
        [np.ones(len(evidence)), np.log(evidence + 0.01), np.log(n_words + 50)], axis=1
    )


def _predict_probability(
    features: np.ndarray, calibration: Sequence[float]
) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((features * calibration).sum(axis=1) / 2)


def _fit_calibration(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps, L2-regularized towards the defaults."""
    prior = np.array(_DEFAULT_CALIBRATION)
    coefficients = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probs = _predict_probability(features, coefficients)
        gradient = features.T @ (labels - probs) - _CALIBRATION_L2_PENALTY * (
            coefficients - prior
        )
        hessian = (features.T * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + _CALIBRATION_L2_PENALTY * np.eye(len(prior)), gradient
        )
        coefficients += step / max(1.0, np.abs(features @ step).max(initial=0) / 2)
    return tuple(coefficients.tolist())
