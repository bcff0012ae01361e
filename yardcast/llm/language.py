"""Language identification with a word-level linear-chain conditional random field (CRF).

Word features are affixes, character n-grams and an entry in a learned lexicon. Learned transition
weights model language switches, and forward-backward gives each word's marginal probability for
each language. Documents have only one label, so the CRF is trained on synthetic code-switched text
built by concatenating runs of their words. Training is split across a few shards of the runs, and
the resulting weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardcast.functions.draws import uniform
from yardcast.functions.sql import double_literal
from yardcast.llm import crf, ragged
from yardcast.llm.corpus import (
    Columns,
    arrow_schema,
    map_texts,
    iter_text_slices,
    repartition_if_small,
)
from yardcast.llm.words import (
    PositionedWords,
    Words,
    to_code_points,
    extend_hashes,
    split_letter_words,
)
from yardcast.operators.frames import extend, aggregate_by_key
from yardcast.operators.tasks import map_batches, broadcast_by_value
from yardcast.sources.workspace import Workspace

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 4000
# The weights are broadcast and take at most 1 MB per language.
MAX_LANGUAGES = 256

PREDICTION_SCHEMA = {
    "lang_pred": "string",
    "score": "double",
    "spans": "array<struct<start: bigint, end: bigint, lang: string>>",
}

_HASH_BITS = 17
_NGRAM_LENGTHS = (1, 2, 3)
# Two-letter affixes are already covered by the trigrams, which include word boundaries.
_AFFIX_LENGTHS = (1, 3, 4)
# Minimum frequency for a word to get its own weights. The minimum share bounds the lexicon size.
_LEXICON_MIN_COUNT, _LEXICON_MIN_SHARE = 3, 2**-17

_MEAN_RUN_WORDS = 12
_TRAINING_CHAIN_WORDS = 32
_BATCH_RUNS = 170
_LEARNING_RATE = 0.15
_NUM_SHARDS = 4
# A sample with fewer characters is re-split over multiple passes, up to the pass limit.
_LEAST_TRAINING_CHARS = 4_000_000
_MOST_PASSES = 200

_RUNS_SCHEMA = {"turn": "bigint", "label": "bigint", "words": "array<binary>"}


class SparseFeatures(NamedTuple):
    """Active features in coordinate format, as (word index, weight column) pairs."""

    word: np.ndarray
    column: np.ndarray


@dataclass
class LanguageModel:
    """A trained CRF. ``languages`` is empty if there was no training data."""

    languages: list[str]
    # Sorted hashes of the frequent words.
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], lexicon: np.ndarray) -> LanguageModel:
        """Create a model with zero weights and transitions that favour staying in one language."""
        weights = np.zeros(
            (len(languages), 2**_HASH_BITS + len(lexicon) + 1), np.float32
        )
        return cls(languages, lexicon, weights, np.eye(len(languages)))

    def features(self, vocabulary: pa.Array) -> SparseFeatures:
        """Extract the hashed n-grams, hashed affixes and lexicon entry of each word."""
        code_points, offsets = to_code_points(vocabulary)
        starts = offsets[:-1]
        word_lengths = np.diff(offsets) - 1
        padded = np.pad(code_points, (0, max(_AFFIX_LENGTHS))).astype(np.uint64)
        hashes = np.ones(len(code_points), np.uint64)
        columns = {}
        for length in range(1, max(_AFFIX_LENGTHS) + 2):
            hashes = extend_hashes(hashes, padded[length - 1 :][: len(code_points)])
            columns[length] = (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)

        word_idx = ragged.parent_indices(word_lengths)
        letter_idx = np.flatnonzero(code_points != ord("\n"))
        pairs = [
            (word_idx, columns[n][letter_idx - (n - 1) // 2]) for n in _NGRAM_LENGTHS
        ]
        for n in _AFFIX_LENGTHS:
            eligible = np.flatnonzero(word_lengths >= n)
            pairs.append((eligible, columns[n + 1][starts[eligible] - 1]))
            pairs.append(
                (
                    eligible,
                    columns[n + 1][starts[eligible] + word_lengths[eligible] - n],
                )
            )
        word_hashes = _hash_words(vocabulary)
        left, right = (
            self.lexicon.searchsorted(word_hashes, side) for side in ("left", "right")
        )
        lexicon_idx = np.where(left < right, left, len(self.lexicon))
        pairs.append((np.arange(len(word_lengths)), 2**_HASH_BITS + lexicon_idx))
        return SparseFeatures(*map(np.concatenate, zip(*pairs)))

    def scores(self, features: SparseFeatures) -> np.ndarray:
        """Compute the context-free emission score of each word for each language."""
        return np.stack(
            [np.bincount(features.word, w.take(features.column)) for w in self.weights]
        )

    def predict(self, texts: pa.Array) -> Columns:
        """Return the `PREDICTION_SCHEMA` columns for each text."""
        tokens = split_letter_words(texts)
        counts, codes, vocabulary = tokens.words
        if not (self.languages and len(codes)):
            defaults = dict(zip(PREDICTION_SCHEMA, (UNDETERMINED, 0.0, [])))
            return {name: [value] * len(texts) for name, value in defaults.items()}

        scores = self.scores(self.features(vocabulary)).take(codes, axis=1)
        marginals, _ = crf.forward_backward(scores, counts, self.transitions)
        text_idx = ragged.parent_indices(counts)
        totals = np.stack(
            [np.bincount(text_idx, row, len(counts)) for row in marginals]
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_language = np.array(self.languages, dtype=object)[totals.argmax(axis=0)]
        return {
            "lang_pred": np.where(has_letter, best_language, UNDETERMINED),
            "score": np.where(
                has_letter, totals.max(axis=0) / np.maximum(counts, 1), 0
            ).round(9),
            "spans": self._spans(tokens, text_idx, marginals.argmax(axis=0)),
        }

    def _spans(
        self, tokens: PositionedWords, text_idx: np.ndarray, labels: np.ndarray
    ) -> pa.Array:
        first = np.flatnonzero(ragged.run_start_mask(text_idx, labels))
        last = np.append(first[1:], len(labels)) - 1
        text_starts = tokens.text_starts[text_idx[first]]
        span_languages = pa.array(self.languages).take(labels[first])
        fields = [
            tokens.starts[first] - text_starts,
            tokens.ends[last] - text_starts,
            span_languages,
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        counts = np.bincount(text_idx[first], minlength=len(tokens.words.counts))
        return ragged.to_list_array(spans, ragged.counts_to_offsets(counts))


def fit_language_model(
    docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> LanguageModel:
    """Train on the documents that have a non-null ``lang`` and at least one letter in ``text``.

    The CRF is fitted on the full texts of at most ``sample_documents`` documents, balanced across
    languages. Sampling is hash-based, so reruns produce the same model and duplicate rows count
    once. No text is collected to the driver, regardless of its length.
    """
    with Workspace.scratch(docs.sparkSession) as workspace:
        candidates = workspace.settle(
            "sample", _sample_documents(docs, sample_documents)
        )
        text_lengths = candidates.selectExpr("turn", "lang", "length(text) AS chars")
        selected = text_lengths.orderBy("turn").take(sample_documents)
        if not selected:
            return LanguageModel.untrained([], np.zeros(0, np.int64))
        sample = repartition_if_small(
            candidates.filter(f"turn <= {double_literal(selected[-1].turn)}"), "turn"
        )
        languages = sorted({row.lang for row in selected})
        lexicon = _build_lexicon(sample, workspace)
        num_passes = math.ceil(
            _LEAST_TRAINING_CHARS / sum(row.chars for row in selected)
        )
        return _train(
            _split_into_runs(sample, languages, min(num_passes, _MOST_PASSES)),
            languages,
            lexicon,
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns of every row with the language prediction for its full text.

    ``lang_pred`` is the language with the highest expected fraction of the words, and ``score`` is
    that fraction; ties go to the first language by name. ``spans`` are the runs of words in one
    language, as code point offsets with exclusive ends. A text that is null or has no letters is
    `UNDETERMINED` with score 0, as is every text if the model has no languages. Even a very long
    text is processed as a single chain in one task.
    """
    broadcast_model = broadcast_by_value(docs.sparkSession, model)
    return map_texts(
        repartition_if_small(docs),
        lambda texts: broadcast_model.value.predict(texts),
        PREDICTION_SCHEMA,
        keep,
    )


def _sample_documents(docs: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` documents, stratified by language, with a random sort key ``turn``."""
    labelled = docs.filter(docs["lang"].isNotNull() & docs["text"].rlike(r"\p{L}"))
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it is no language code"
        )
    counts_df = F.broadcast(docs.sparkSession.createDataFrame(lang_counts))
    with_counts = labelled.select("doc_id", "text", "lang").join(counts_df, "lang")
    # Scale by the count so that about n documents per language have `turn` below n.
    keyed = extend(
        with_counts,
        {"turn": f"{uniform('language sample', 0, 'doc_id', 'text')} * count"},
    )
    sampled = keyed.filter(f"turn < {double_literal(size / max(len(lang_counts), 1))}")
    return sampled.select("turn", "lang", "text").distinct()


def _hash_words(vocabulary: pa.Array) -> np.ndarray:
    words = Words(np.array([len(vocabulary)]), np.arange(len(vocabulary)), vocabulary)
    return words.hashes().view(np.int64)


def _build_lexicon(sample: DataFrame, workspace: Workspace) -> np.ndarray:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in iter_text_slices(batches):
            _, codes, vocabulary = split_letter_words(texts).words
            yield pa.record_batch(
                {"word": _hash_words(vocabulary), "uses": np.bincount(codes)}
            )

    partial_counts = map_batches(
        sample.select("text"), count_words, {"word": "bigint", "uses": "bigint"}
    )
    word_counts = workspace.settle(
        "words", aggregate_by_key(partial_counts, ["word"], {"uses": "sum(uses)"})
    )
    (total,) = word_counts.selectExpr("coalesce(sum(uses), 0)").first()
    frequent = word_counts.filter(
        f"uses >= {double_literal(max(_LEXICON_MIN_COUNT, _LEXICON_MIN_SHARE * total))}"
    )
    return np.sort(frequent.toArrow()["word"].to_numpy())


def _split_into_runs(
    sample: DataFrame, languages: list[str], num_passes: int
) -> DataFrame:
    """Split each full text into runs of words, with different hash-based boundaries per pass."""
    schema = arrow_schema(_RUNS_SCHEMA)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches):
            counts, codes, vocabulary = split_letter_words(texts).words
            text_idx = ragged.parent_indices(counts)
            positions = ragged.local_indices(counts).astype(np.uint64)
            seeds = rows["seed"].to_numpy().view(np.uint64)[text_idx]
            hashes = (
                extend_hashes(extend_hashes(seeds, positions), seeds) >> 8
            ).astype(np.int64)
            sort_keys, remainders = np.divmod(hashes, _MEAN_RUN_WORDS)
            run_starts = np.flatnonzero((remainders == 0) | (positions == 0))
            labels = pc.index_in(rows["lang"], pa.array(languages)).to_numpy()[
                text_idx[run_starts]
            ]
            words = ragged.to_list_array(
                vocabulary.take(codes), np.append(run_starts, len(codes))
            )
            yield pa.record_batch(
                [sort_keys[run_starts], labels, words], list(_RUNS_SCHEMA)
            ).cast(schema)

    replicated = sample.selectExpr("*", f"explode(sequence(1, {num_passes})) AS pass")
    return map_batches(
        extend(replicated, {"seed": "xxhash64(turn, lang, pass)"}),
        split_batches,
        _RUNS_SCHEMA,
    )


def _train(runs: DataFrame, languages: list[str], lexicon: np.ndarray) -> LanguageModel:
    """Train one model per shard on its runs in ``turn`` order, then average the parameters."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_model = LanguageModel.untrained(languages, lexicon)
        accumulators = np.ones_like(shard_model.weights), np.ones_like(
            shard_model.transitions
        )
        for batch in batches:
            for start in range(0, len(batch), _BATCH_RUNS):
                _adagrad_step(
                    shard_model, batch.slice(start, _BATCH_RUNS), *accumulators
                )
        rows = np.hstack(
            [shard_model.transitions, shard_model.weights], dtype=np.float32
        )
        yield pa.record_batch(
            {"label": range(len(rows)), "row": [row.tobytes() for row in rows]}
        )

    sharded = runs.repartitionById(
        _NUM_SHARDS, F.expr(f"int(pmod(xxhash64(turn), {_NUM_SHARDS}))")
    )
    schema = {"label": "bigint", "row": "binary"}
    model = LanguageModel.untrained(languages, lexicon)
    totals = np.zeros((len(languages), len(languages) + model.weights.shape[1]))
    for label, row in map_batches(
        sharded.sortWithinPartitions("turn"), train_shard, schema
    ).collect():
        totals[label] += np.frombuffer(row, np.float32)
    model.transitions[:], model.weights[:] = np.hsplit(
        totals / _NUM_SHARDS, [len(languages)]
    )
    return model


def _adagrad_step(
    model: LanguageModel,
    runs: pa.RecordBatch,
    weight_accumulator: np.ndarray,
    transition_accumulator: np.ndarray,
) -> None:
    """Take one AdaGrad step to increase the conditional likelihood of the concatenated runs."""
    labels = runs["label"].to_numpy().repeat(runs["words"].value_lengths())
    chain_lengths = crf.chain_lengths(np.array([len(labels)]), _TRAINING_CHAIN_WORDS)
    features = model.features(runs["words"].flatten())
    marginals, expected_counts = crf.forward_backward(
        model.scores(features), chain_lengths, model.transitions
    )

    one_hot = np.eye(len(model.languages))[:, labels]
    codes, active_cols = ragged.factorize(features.column)
    gradients = np.stack(
        [np.bincount(codes, row.take(features.word)) for row in one_hot - marginals]
    )
    active_cols = active_cols.to_numpy()
    weight_accumulator[:, active_cols] += gradients**2
    model.weights[:, active_cols] += (
        _LEARNING_RATE * gradients / np.sqrt(weight_accumulator[:, active_cols])
    )

    successor_idx = np.flatnonzero(ragged.local_indices(chain_lengths))
    gradients = (
        one_hot[:, successor_idx - 1] @ one_hot[:, successor_idx].T - expected_counts
    )
    transition_accumulator += gradients**2
    model.transitions += _LEARNING_RATE * gradients / np.sqrt(transition_accumulator)
