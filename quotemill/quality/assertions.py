"""The 34 data quality assertions that every published set of models must pass."""

from quotemill.functions.labels import MOVEMENT_LABELS, RANK_LABELS, SENTIMENT_LABELS
from quotemill.models.marts import TOP_ASSETS_MAX_RANK
from quotemill.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    Unique,
)

_DERIVED_COLUMNS = (
    NotNull("rank_category"),
    NotNull("price_movement_category"),
    NotNull("market_share_pct"),
    AcceptedValues("rank_category", RANK_LABELS),
    AcceptedValues("price_movement_category", MOVEMENT_LABELS),
    AcceptedRange("market_share_pct", 0, 100),
)

MODEL_ASSERTIONS: dict[str, tuple[Check, ...]] = {
    "staged": (
        Unique(("asset_id", "load_date")),
        NotNull("asset_id"),
        NotNull("symbol"),
        NotNull("asset_name"),
        NotNull("market_rank"),
        NotNull("price_usd"),
        NotNull("market_cap"),
        NotNull("load_date"),
        NotNull("loaded_at"),
        AcceptedRange("market_rank", low=1),
        AcceptedRange("price_usd", low=0, inclusive=False),
        AcceptedRange("market_cap", low=0, inclusive=False),
    ),
    "enriched": _DERIVED_COLUMNS,
    "top_assets": (
        NotNull("market_rank"),
        AcceptedRange("market_rank", 1, TOP_ASSETS_MAX_RANK),
        *_DERIVED_COLUMNS,
    ),
    "market_overview": (
        NotNull("total_market_cap"),
        NotNull("btc_dominance_pct"),
        NotNull("eth_dominance_pct"),
        NotNull("market_sentiment"),
        AcceptedRange("total_market_cap", low=0, inclusive=False),
        AcceptedRange("btc_dominance_pct", 0, 100),
        AcceptedRange("eth_dominance_pct", 0, 100),
        AcceptedValues("market_sentiment", SENTIMENT_LABELS),
    ),
}
