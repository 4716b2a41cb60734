"""Convert model margins to probabilities and predicted classes."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

RELEVANCE_THRESHOLD = 0.5


def sigmoid(margin_col: str) -> Column:
    """Convert a log-odds margin to a probability. Extreme margins saturate to exactly 0 or 1."""
    return expr(f"1 / (1 + exp(-{margin_col}))")


def is_relevant(probability_col: str) -> Column:
    """Return whether a probability is strictly greater than the relevance threshold."""
    return expr(f"{probability_col} > {RELEVANCE_THRESHOLD}D")


def prediction(probability_col: str) -> Column:
    """Return the predicted class for a probability: 1 if relevant, 0 if not."""
    return is_relevant(probability_col).cast("int")
