"""Voting rules shared by fitted ensembles, stored scores and streams."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def majority_vote(n_positive: Column, n_members: Column) -> Column:
    """Return 1 if at least half of the members predict 1, else 0. Ties resolve to 1."""
    return (2 * n_positive >= n_members).cast("int")


def probability_to_class(p_positive: Column, tolerance: float = 0.0) -> Column:
    """Return 1 if the probability exceeds 0.5 by more than ``tolerance``. Ties resolve to 0."""
    return (p_positive - 0.5 > tolerance).cast("int")


def vote_confidence(
    vote: Column, min_probability: Column, max_probability: Column
) -> Column:
    """Return the maximum class probability across members if the vote is 0, else the minimum.

    This is not the probability of the winning class: it may come from a member that predicted
    the other class.
    """
    return F.when(vote == 0, max_probability).otherwise(min_probability)
