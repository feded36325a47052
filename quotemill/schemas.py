"""Schema definitions for the API feed and the storage layers."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(28, 8)
CHANGE = DecimalType(18, 8)
MONEY = DecimalType(38, 2)
PERCENT = DecimalType(18, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Asset fields always stored in the raw layer, named as in the price API.
ASSET_FIELDS = (
    "id",
    "symbol",
    "name",
    "rank",
    "priceUsd",
    "changePercent24Hr",
    "marketCapUsd",
)

# Snapshots are keyed by asset and date. The current version is the highest by VERSION_ORDER;
# the columns after load_datetime are only deterministic tie-breakers for simultaneous loads.
SNAPSHOT_KEY = ("asset_id", "load_date")
VERSION_ORDER = (
    "load_datetime",
    "market_cap",
    "price_usd",
    "change_24h",
    "rank",
    "symbol",
    "asset_name",
)

RESPONSES = schema(response_id=LONG, load_date=DATE, load_datetime=TIMESTAMP, body=TEXT)

REJECTED_RESPONSES = schema(
    response_id=LONG, load_date=DATE, load_datetime=TIMESTAMP, body=TEXT, verdict=TEXT
)

# Extra raw columns when all fields are retained: the asset's response and position, and any unmapped or nested fields.
ALL_FIELDS = {
    "response_id": LONG,
    "position": INT,
    "other_fields": MapType(TEXT, schema(text=TEXT, json=TEXT)),
}


def raw_schema(
    extra_fields: Sequence[str] = (), all_fields: bool = False
) -> StructType:
    """Build the raw schema: asset fields as strings with lowercase names, followed by quote and load time metadata."""
    asset_columns = {name.lower(): TEXT for name in (*ASSET_FIELDS, *extra_fields)}
    metadata_columns = {
        "api_timestamp": LONG,
        "load_date": DATE,
        "load_datetime": TEXT,
    } | (ALL_FIELDS if all_fields else {})
    if len(asset_columns | metadata_columns) != len(ASSET_FIELDS) + len(
        extra_fields
    ) + len(metadata_columns):
        raise ValueError(f"extra fields {list(extra_fields)} repeat a column of raw")
    return schema(**asset_columns, **metadata_columns)


REJECTED_QUOTES = schema(
    id=TEXT,
    load_date=DATE,
    load_datetime=TEXT,
    api_timestamp=LONG,
    priceusd=TEXT,
    marketcapusd=TEXT,
    reason=TEXT,
)

SNAPSHOTS = schema(
    asset_id=TEXT,
    symbol=TEXT,
    asset_name=TEXT,
    rank=INT,
    price_usd=PRICE,
    change_24h=CHANGE,
    market_cap=MONEY,
    load_datetime=TIMESTAMP,
    load_date=DATE,
)

DAILY_SUMMARY = schema(
    load_date=DATE,
    total_assets=LONG,
    total_market_cap=MONEY,
    avg_market_cap=MONEY,
    avg_price=PRICE,
    max_price=PRICE,
    min_price=PRICE,
    avg_change_24h=CHANGE,
    growing_count=LONG,
    declining_count=LONG,
    top_10_count=LONG,
    top_50_count=LONG,
    strong_growth_count=LONG,
    growth_count=LONG,
    decline_count=LONG,
    strong_decline_count=LONG,
    load_datetime=TIMESTAMP,
)

# Daily summary with every refresh retained. A date's current row has the highest (load_datetime, refresh_id).
SUMMARY_REFRESHES = StructType([StructField("refresh_id", LONG), *DAILY_SUMMARY])

TOP_ASSETS = schema(
    load_date=DATE,
    asset_id=TEXT,
    symbol=TEXT,
    asset_name=TEXT,
    market_rank=INT,
    price_usd=PRICE,
    price_change_24h_pct=CHANGE,
    price_change_usd=MONEY,
    market_cap=MONEY,
    market_share_pct=PERCENT,
    rank_category=TEXT,
    price_movement_category=TEXT,
)

MARKET_OVERVIEW = schema(
    load_date=DATE,
    total_market_cap=MONEY,
    btc_dominance_pct=PERCENT,
    eth_dominance_pct=PERCENT,
    avg_change_24h=CHANGE,
    highest_price_symbol=TEXT,
    top_gainer_symbol=TEXT,
    top_loser_symbol=TEXT,
    market_sentiment=TEXT,
)

ASSET_LABELS = schema(
    asset_id=TEXT,
    version_no=INT,
    symbol=TEXT,
    asset_name=TEXT,
    valid_from=DATE,
    valid_to=DATE,
    days_seen=LONG,
)

CHECK_REPORT = schema(
    model=TEXT, check_kind=TEXT, column_name=TEXT, failures=LONG, passed=BOOLEAN
)

ROLLED_BACK_KEYS = schema(asset_id=TEXT, load_date=DATE, withdrawn_rows=LONG)

QUALITY_RULES = schema(
    rule_id=LONG,
    target_table=TEXT,
    rule_kind=TEXT,
    target_columns=ArrayType(TEXT),
    min_value=DecimalType(28, 2),
    max_value=DecimalType(28, 2),
    is_inclusive=BOOLEAN,
    allowed_values=ArrayType(TEXT),
)
