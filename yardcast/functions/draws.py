"""Deterministic random sampling based on a hash of a seed and a key.

Unlike ``rand``, the results do not depend on partitioning, row order or task retries.
"""

import itertools
import math

from yardcast.functions.sql import SqlExpr, double_literal, quoted

_DOUBLE_BITS = 53
# The probability of a larger Poisson(1) count is below the resolution of the uniform samples.
_MAX_POISSON_COUNT = 18


def uniform(salt: str, seed: SqlExpr | int, *key: SqlExpr) -> SqlExpr:
    """Return a uniform sample from [0, 1), independent across salts, seeds and keys."""
    hashed = f"xxhash64({quoted(salt)}, bigint({seed}), {', '.join(key)})"
    return f"(shiftrightunsigned({hashed}, {64 - _DOUBLE_BITS}) / {double_literal(2**_DOUBLE_BITS)})"


def poisson_count(sample: SqlExpr) -> SqlExpr:
    """Convert a uniform sample to a Poisson count with mean 1, using the inverse CDF."""
    probabilities = (
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    cases = " ".join(
        f"WHEN {sample} < {double_literal(bound)} THEN {count}"
        for count, bound in enumerate(itertools.accumulate(probabilities))
    )
    return f"CASE {cases} ELSE {_MAX_POISSON_COUNT} END"
