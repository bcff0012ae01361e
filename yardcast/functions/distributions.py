"""Label encodings, probability distributions over yards gained, and scoring metrics.

A distribution is an array with one bin for each gain from -99 to 99 yards. A *PMF* holds the
probability of each gain, and a *CDF* the probability of gaining at most that much.
"""

from yardcast.functions.sql import SqlExpr, array_of, double_literal, value_if

MAX_GAIN = 99
NUM_BINS = 2 * MAX_GAIN + 1

# Smaller probabilities are clipped to this value to keep the log loss finite.
MIN_PROBABILITY = 1e-7
# Floating-point tolerance when comparing a cumulative sum with a quantile level.
_ROUNDING_TOLERANCE = 1e-12


def label_bin(yards: SqlExpr) -> SqlExpr:
    """Return the bin index of a gain. Out-of-range gains are null, never clipped or wrapped."""
    return value_if(
        f"{yards} >= -{MAX_GAIN} AND {yards} <= {MAX_GAIN}", f"{yards} + {MAX_GAIN}"
    )


def one_hot(label: SqlExpr) -> SqlExpr:
    """Return the PMF of a point mass at the label's bin."""
    return f"concat(array_repeat(0, {label}), array(1), array_repeat(0, {NUM_BINS - 1} - {label}))"


def step_cdf(label: SqlExpr) -> SqlExpr:
    """Return the CDF of a point mass at the label's bin."""
    return f"concat(array_repeat(0, {label}), array_repeat(1, {NUM_BINS} - {label}))"


def pmf_validation_error(pmf: SqlExpr) -> SqlExpr:
    """Return the reason an array is not a valid PMF, or null if valid. The sum is not checked."""
    # For an absent value, array_contains returns null if and only if the array has a null element.
    return f"""CASE
        WHEN {pmf} IS NULL THEN 'missing'
        WHEN size({pmf}) <> {NUM_BINS} THEN 'wrong_length'
        WHEN isnan(array_max({pmf})) THEN 'not_a_number'
        WHEN array_min({pmf}) < 0 OR array_max({pmf}) > 1 THEN 'out_of_range'
        WHEN array_contains({pmf}, -1F) IS NULL THEN 'missing_entry'
    END"""


def sum_per_bin(distribution: SqlExpr) -> SqlExpr:
    """Aggregate by element-wise sum, using constant memory regardless of group size."""
    return array_of(f"sum({distribution}[{i}])" for i in range(NUM_BINS))


def sum_per_bin_of_few(distribution: SqlExpr) -> SqlExpr:
    """Aggregate like `sum_per_bin` at half the cost. Use only for groups known to be small."""
    return f"""aggregate(
        collect_list({distribution}),
        array_repeat(0D, {NUM_BINS}),
        (totals, entries) -> zip_with(totals, entries, (total, entry) -> total + entry))"""


def modal_bin(pmf: SqlExpr) -> SqlExpr:
    """Return the most likely bin, breaking ties by lowest index."""
    return f"int(array_position({pmf}, array_max({pmf})) - 1)"


def modal_yards(pmf: SqlExpr) -> SqlExpr:
    """Return the most likely gain, breaking ties by smallest gain."""
    return f"({modal_bin(pmf)} - {MAX_GAIN})"


def expected_yards(pmf: SqlExpr) -> SqlExpr:
    """Return the expected gain: the probability-weighted sum of all gains."""
    terms = f"transform({pmf}, (chance, bin) -> double(chance) * (bin - {MAX_GAIN}))"
    return f"aggregate({terms}, 0D, (total, term) -> total + term)"


def quantile_yards(cdf: SqlExpr, level: float) -> SqlExpr:
    """Return the smallest gain whose CDF is at least ``level``, or null if there is none."""
    num_below = f"size(filter({cdf}, chance -> chance < {double_literal(level - _ROUNDING_TOLERANCE)}))"
    return f"(nullif({num_below}, {NUM_BINS}) - {MAX_GAIN})"


def crps(pmf: SqlExpr, label: SqlExpr) -> SqlExpr:
    """Return the continuous ranked probability score: the mean squared error of the CDF.

    The forecast's cumulative sum is capped at 1 and not renormalised. Lower is better.
    """

    def accumulate_error(pmf_slice: SqlExpr, initial: SqlExpr, target: int) -> SqlExpr:
        return f"""aggregate({pmf_slice}, {initial}, (seen, chance) -> named_struct(
            'mass', seen.mass + chance,
            'error', seen.error + pow(least(seen.mass + chance, 1D) - {target}, 2)))"""

    below_label = accumulate_error(
        f"slice({pmf}, 1, {label})", "named_struct('mass', 0D, 'error', 0D)", target=0
    )
    total = accumulate_error(
        f"slice({pmf}, {label} + 1, {NUM_BINS})", below_label, target=1
    )
    return f"({total}.error / {NUM_BINS})"


def log_loss(pmf: SqlExpr, label: SqlExpr) -> SqlExpr:
    """Return the cross-entropy against the true bin."""
    return f"(0D - ln(greatest(double({pmf}[{label}]), {double_literal(MIN_PROBABILITY)})))"


def ordinal_log_loss(pmf: SqlExpr, label: SqlExpr) -> SqlExpr:
    """Return the log loss, weighted 1x to 2x by the distance from the modal to the true bin."""
    return f"({log_loss(pmf, label)} * (1 + abs({label} - {modal_bin(pmf)}) / {NUM_BINS - 1}))"
