"""Learn a lexicon of insulting words and word stems from labelled documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yardcast.functions.sql import array_of, double_literal, value_if
from yardcast.llm import ragged
from yardcast.llm.corpus import iter_text_slices
from yardcast.llm.words import split_letter_words
from yardcast.operators.frames import extend, aggregate_by_key
from yardcast.operators.tasks import map_batches
from yardcast.sources.workspace import Workspace

STEM_LENGTHS = range(3, 9)

# An insult must be at least this many times as frequent in toxic text as in clean text.
_MIN_RATIO = 20
# Minimum log-likelihood ratio. About one term in a million reaches it by chance.
_MIN_SIGNIFICANCE = 12
_WORD_COUNTS_SCHEMA = {"word": "string", "toxic": "bigint", "clean": "bigint"}


def fit_insult_lexicon(
    labelled_docs: DataFrame, workspace: Workspace
) -> tuple[dict[str, float], dict[str, float]]:
    """Return the words and the stems that predict ``toxic``, each mapped to its smoothed precision.

    Words are counted once per document, so repetition in a single text cannot skew the result.
    Every term that meets the thresholds is collected, regardless of its length, so
    ``labelled_docs`` must be a bounded sample.
    """
    aggregations = {"toxic": "sum(toxic)", "clean": "sum(clean)"}
    partial_counts = map_batches(
        labelled_docs.select("text", "toxic"),
        _count_words_by_label,
        _WORD_COUNTS_SCHEMA,
    )
    word_counts = workspace.settle(
        "word_uses", aggregate_by_key(partial_counts, ["word"], aggregations)
    )
    toxic_total, clean_total = word_counts.selectExpr(*aggregations.values()).first()
    if not (toxic_total and clean_total):
        return {}, {}

    stems = (
        value_if(f"length(word) > {n}", f"left(word, {n}) || '*'") for n in STEM_LENGTHS
    )
    term_expr = f"explode(array_compact({array_of(['word', *stems])})) AS term"
    term_counts = word_counts.selectExpr(term_expr, *aggregations)
    toxic_rate = double_literal(toxic_total / (toxic_total + clean_total))
    metrics = {
        "uses": "toxic + clean",
        "weight": "toxic / (uses + 2)",
        "significance": f"""toxic * ln(toxic / uses / {toxic_rate})
            + if(clean = 0, 0, clean * ln(clean / uses / (1 - {toxic_rate})))""",
    }
    significant_terms = extend(
        aggregate_by_key(term_counts, ["term"], aggregations), metrics
    ).filter(
        f"toxic * (1 - {toxic_rate}) >= {_MIN_RATIO} * clean * {toxic_rate}"
        f" AND significance >= {_MIN_SIGNIFICANCE}"
    )
    term_weights = sorted(significant_terms.select("term", "weight").collect())
    return (
        {term: weight for term, weight in term_weights if not term.endswith("*")},
        {term[:-1]: weight for term, weight in term_weights if term.endswith("*")},
    )


def _count_words_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_slices(batches):
        words_per_doc, codes, vocabulary = split_letter_words(texts).words
        _, doc_word_pairs = ragged.factorize(
            ragged.parent_indices(words_per_doc) << 32 | codes
        )
        doc_indices, codes = np.divmod(doc_word_pairs.to_numpy(), 1 << 32)
        is_toxic = rows["toxic"].to_numpy()[doc_indices] == 1
        doc_counts = [
            np.bincount(codes[mask], minlength=len(vocabulary))
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch(
            [vocabulary.cast(pa.string()), *doc_counts], list(_WORD_COUNTS_SCHEMA)
        )
