"""Column expressions for labels and predicted probabilities."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit, ln, when

from clickodds.schema import LABEL

# Clip probabilities by this margin from 0 and 1, so that their logarithms are finite.
PROBABILITY_EPSILON = 1e-15


def is_converted() -> Column:
    """True for a click that led to a purchase; false if it did not or has no label yet."""
    return col(LABEL).eqNullSafe(1)


def clip_probability(probability: Column) -> Column:
    """Clip a probability to lie strictly between 0 and 1, preserving nulls."""
    lower = lit(PROBABILITY_EPSILON)
    upper = lit(1 - PROBABILITY_EPSILON)
    return when(probability.isNotNull(), greatest(lower, least(upper, probability)))


def log_loss(label: Column, probability: Column) -> Column:
    """Return the per-row binary cross-entropy, using the natural log. `label` is a boolean."""
    clipped = clip_probability(probability)
    return -ln(when(label, clipped).otherwise(1 - clipped))
