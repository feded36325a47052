"""Report categories for assets and days, and normalization of ticker text into matching keys."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import translate, trim, when

# Report labels from best to worst. Each limit applies to the label at the same index; the last label is the default.
RANK_LABELS = ("Top_10", "Top_50", "Top_100", "Other")
RANK_LIMITS = (10, 50, 100)
MOVEMENT_LABELS = ("Strong_Growth", "Growth", "Decline", "Strong_Decline")
MOVEMENT_LIMITS = (10, 0, -10)
SENTIMENT_LABELS = ("Very Bullish", "Bullish", "Bearish", "Very Bearish")
SENTIMENT_LIMITS = (5, 0, -5)

STRONG_MOVEMENTS = (MOVEMENT_LABELS[0], MOVEMENT_LABELS[-1])


def _first_match(conditions: list[Column], labels: tuple[str, ...]) -> Column:
    case_expr = when(conditions[0], labels[0])
    for condition, label in zip(conditions[1:], labels[1:-1], strict=True):
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(labels[-1])


def rank_category(rank: Column) -> Column:
    """Map ``rank`` to the smallest matching tier (top 10, 50 or 100), or 'Other' if it is above 100 or null."""
    return _first_match([rank <= limit for limit in RANK_LIMITS], RANK_LABELS)


def movement_category(change_pct: Column) -> Column:
    """Classify a 24-hour change. Zero maps to 'Decline' and null maps to 'Strong_Decline'."""
    return _first_match(
        [change_pct > limit for limit in MOVEMENT_LIMITS], MOVEMENT_LABELS
    )


def is_strong_move(change_pct: Column) -> Column:
    """Return whether a change is 'Strong_Growth' or 'Strong_Decline', or null if the change is null."""
    return (change_pct > MOVEMENT_LIMITS[0]) | (change_pct <= MOVEMENT_LIMITS[-1])


def sentiment(change_pct: Column) -> Column:
    """Aggregate a group to a sentiment label based on its mean change. Compares sums to avoid rounding the mean."""
    total = F.sum(change_pct)
    count = F.count(change_pct)
    return _first_match(
        [total > count * limit for limit in SENTIMENT_LIMITS], SENTIMENT_LABELS
    )


def normalize_label(text: Column) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters. Non-ASCII letters are left unchanged."""
    return translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)
