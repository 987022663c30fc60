"""Conversions between counts, log-odds and probabilities."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, log


def smoothed_log_odds(
    successes: Column,
    trials: Column,
    prior_rate: Column | float = 0.5,
    prior_trials: float = 2,
) -> Column:
    """Return the log-odds of success, smoothed by ``prior_trials`` pseudo-counts at ``prior_rate``."""
    prior_successes = prior_rate * prior_trials
    return log(
        (successes + prior_successes)
        / (trials - successes + prior_trials - prior_successes)
    )


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
