"""Expressions for rounding, scaling and deterministic random sampling."""

MAX_BERNOULLI_TRIALS = 256


def round_half_even(value: str, decimals: int) -> str:
    """Scale, round half to even and scale back in double precision, matching NumPy and pandas.

    Spark's ``round`` and ``bround`` use the decimal representation and can differ near ties.
    """
    return f"rint(({value}) * 1e{decimals}) / 1e{decimals}"


def min_max_scale(value: str, min_value: str, max_value: str) -> str:
    """Scale ``value`` so that ``min_value`` is 0 and ``max_value`` is 1; null if they are equal."""
    return f"try_divide(({value}) - ({min_value}), ({max_value}) - ({min_value}))"


def seeded_uniform(*seeds: str) -> str:
    """Draw uniformly from [0, 1) based only on ``seeds``, so task retries are deterministic."""
    return f"shiftrightunsigned(xxhash64({', '.join(seeds)}), 11) / {2**53}D"


def binomial_draw(n_trials: str, probability: str, seed: str) -> str:
    """Draw the number of successes in ``n_trials`` (at least 1) trials, determined by ``seed``.

    Small counts are simulated as individual Bernoulli trials. Larger counts use a binary search
    over the exact distribution, which takes one step per bit of the count.
    """
    bernoulli_sum = f"size(filter(sequence(1L, {n_trials}), trial -> {seeded_uniform(seed, 'trial')} < {probability}))"
    candidate = "(found + shiftleft(1L, bit))"
    tail_probability = _regularized_beta(
        probability, candidate, f"{n_trials} - {candidate} + 1"
    )
    binary_search = (
        f"aggregate(sequence(int(log2({n_trials})), 0), 0L, (found, bit) -> "
        f"IF({candidate} <= {n_trials} AND {seeded_uniform(seed)} < {tail_probability}, {candidate}, found))"
    )
    return (
        f"CASE WHEN {probability} >= 1 THEN {n_trials} "
        f"WHEN {n_trials} <= {MAX_BERNOULLI_TRIALS} THEN {bernoulli_sum} ELSE {binary_search} END"
    )


def _regularized_beta(x: str, a: str, b: str) -> str:
    """Call the regularized incomplete beta function in Commons Math, which ships with Spark."""
    return (
        "double(java_method('org.apache.commons.math3.special.Beta', 'regularizedBeta', "
        f"double({x}), double({a}), double({b})))"
    )
