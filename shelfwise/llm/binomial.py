"""Exact binomial tail probabilities and confidence bounds as Spark SQL expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.llm.documents import let

MAX_EXACT_FACTORIAL_N = 20
BISECTION_STEPS = 40


def binomial_cdf(events: Column, trials: Column, rate: Column) -> Column:
    """Return the probability of at most `events` in `trials`. Requires `rate >= events / trials`.

    Terms more than `6 * sqrt(trials)` below `events` are skipped: by Hoeffding's inequality
    they sum to less than 1e-31.
    """

    def binomial_pmf(count: Column) -> Column:
        log_coeff = (
            _log_factorial(trials)
            - _log_factorial(count)
            - _log_factorial(trials - count)
        )
        return F.exp(
            log_coeff + count * F.log(rate) + (trials - count) * F.log1p(-rate)
        )

    counts = F.sequence(
        F.greatest(events - F.ceil(6 * F.sqrt(trials)), F.lit(0)), events
    )
    return F.aggregate(counts, F.lit(0.0), lambda acc, count: acc + binomial_pmf(count))


def clopper_pearson_upper_bound(events: Column, trials: Column, alpha: float) -> Column:
    """Return the Clopper-Pearson upper bound: the rate at which the binomial CDF equals `alpha`."""

    def tighten_bound(bound: Column, step: Column) -> Column:
        return let(
            bound - (1 - events / trials) / F.pow(F.lit(2), step),
            lambda rate: F.when(
                binomial_cdf(events, trials, rate) <= alpha, rate
            ).otherwise(bound),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(BISECTION_STEPS)), F.lit(1.0), tighten_bound
    )


def _log_factorial(n: Column) -> Column:
    """Compute log(n!) exactly while n! fits in 64 bits, else to within 1e-12 (Stirling series)."""
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    stirling = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + series
    return F.when(
        n <= MAX_EXACT_FACTORIAL_N, F.log(F.factorial(n.cast("int")))
    ).otherwise(stirling)
