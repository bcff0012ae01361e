"""Collocation mining: find frequent phrases whose parts rarely occur without each other."""

import math
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame

from yardcast.functions.sql import SqlExpr, array_of, value_if
from yardcast.llm.phrase_counts import DEFAULT_SUFFIX_BUDGET, count_phrases
from yardcast.operators.frames import extend, get_shuffle_partitions, aggregate_by_key
from yardcast.operators.groups import align, lookup_join, salted_join
from yardcast.sources.workspace import Workspace

COLLOCATIONS_SQL = (resources.files(__package__) / "collocations.sql").read_text(
    encoding="utf-8"
)

# The maximum score, reached by a phrase whose parts occur nowhere else.
SCORE_SCALE = 1_000_000

# Maximum number of partial top-k results that one ranking task merges.
_FAN_IN = 64


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds that define a collocation, and the number of results per language."""

    max_words: int = 4
    min_count: int = 30
    # Drop a phrase if a longer one accounts for at least this percentage of its occurrences.
    absorbed_percent: int = 80
    top: int = 2000

    def __post_init__(self) -> None:
        if (
            self.max_words < 2
            or min(self.min_count, self.absorbed_percent, self.top) < 1
        ):
            raise ValueError(
                "a collocation needs two words, and all limits must be positive"
            )


def mine_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    budget: int = DEFAULT_SUFFIX_BUDGET,
) -> DataFrame:
    """Count the phrases in all documents and rank the collocations of each language.

    See `count_phrases` for the definition of a phrase and the handling of irregular rows, and
    `rank_collocations` for the output. A language with no frequent phrases produces no rows.
    """
    counts = count_phrases(docs, config.max_words, config.min_count, budget)
    return rank_collocations(
        Workspace.open(docs.sparkSession).settle("phrases", counts), config
    )


def rank_collocations(
    counts: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top phrases per ``lang`` with their ``rank``, from materialized phrase counts.

    A phrase occurs ``a`` times among the language's ``n`` words. When it is split in two, its parts
    occur ``l`` and ``r`` times, and ``score`` is their Dice coefficient in millionths, rounded
    down. The lowest-scoring split is used, or the first one on a tie. Ties between phrases are
    broken by descending frequency, then by byte order. All arithmetic is exact.
    """
    multiword_phrases = counts.filter("n_words >= 2").withColumnRenamed(
        "occurrences", "a"
    )
    candidates = extend(multiword_phrases, {"words": "split(phrase, ' ')"})
    splits = _drop_subsumed_phrases(candidates, config).selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS k"
    )
    part_exprs = {
        "l_part": _subphrase("1", "k"),
        "r_part": _subphrase("k + 1", "n_words - k"),
    }
    splits = extend(splits, part_exprs).select("lang", "phrase", "a", "k", *part_exprs)
    for side in "lr":
        part_counts = counts.selectExpr(
            "lang", f"phrase AS {side}_part", f"occurrences AS {side}"
        )
        # Estimate the rows per join key: each phrase that starts or ends with a part accounts for
        # at least `min_count` of the part's occurrences.
        key_sizes = extend(
            part_counts,
            {"count": f"{side} div {config.min_count} * {config.max_words}"},
        )
        splits = salted_join(
            splits, part_counts, ["lang", f"{side}_part"], "phrase", sizes=key_sizes
        )

    score_expr = f"{_to_decimal('a')} * {2 * SCORE_SCALE} div ({_to_decimal('l')} + r)"
    min_split_agg = {"cut": f"min(struct({score_expr} AS score, k, l, r))"}
    scored = aggregate_by_key(
        splits, ["lang", "phrase", "a"], min_split_agg
    ).selectExpr("* EXCEPT (cut)", "cut.*")
    word_totals = counts.filter("n_words = 0").selectExpr("lang", "occurrences AS n")
    ranked = lookup_join(_top_k_per_language(scored, config.top), word_totals, ["lang"])
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _drop_subsumed_phrases(
    candidates: DataFrame, config: CollocationConfig
) -> DataFrame:
    """Drop candidates subsumed by a longer candidate, even if that one is also dropped."""
    subphrase_exprs = [
        value_if(
            f"n_words > {length} AND n_words >= {offset + length}",
            _subphrase(str(offset + 1), str(length)),
        )
        for length in range(2, config.max_words)
        for offset in range(config.max_words - length + 1)
    ]
    if not subphrase_exprs:
        return candidates
    subphrases = candidates.selectExpr(
        "lang", f"explode(array_compact({array_of(subphrase_exprs)})) phrase", "a"
    )
    superphrase_counts = aggregate_by_key(
        subphrases, ["lang", "phrase"], {"longer": "max(a)"}
    )
    is_subsumed = f"{_to_decimal('longer')} * 100 >= {_to_decimal('a')} * {config.absorbed_percent}"
    joined = align(candidates, superphrase_counts, ["lang", "phrase"], "left")
    return joined.filter(f"longer IS NULL OR NOT {is_subsumed}").drop("longer")


def _top_k_per_language(scored: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` phrases per language.

    Ranking runs over progressively fewer hash buckets, since the data may be skewed by language.
    """
    num_buckets = get_shuffle_partitions(scored.sparkSession)
    while True:
        partition_clause = f"PARTITION BY lang, pmod(xxhash64(phrase), {num_buckets})"
        rank_expr = f"bigint(row_number() OVER ({partition_clause} ORDER BY score DESC, a DESC, phrase))"
        scored = extend(scored, {"rank": rank_expr}).filter(f"rank <= {k}")
        if num_buckets == 1:
            return scored
        num_buckets = math.ceil(num_buckets / _FAN_IN)


def _subphrase(start: SqlExpr, length: SqlExpr) -> SqlExpr:
    return f"array_join(slice(words, {start}, {length}), ' ')"


def _to_decimal(count: SqlExpr) -> SqlExpr:
    """Cast a count to decimal so that products can exceed 64 bits without overflowing."""
    return f"CAST({count} AS decimal(20))"
