"""Column lists and schemas for the input tables and downstream layers."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Varchar:
    """SQL VARCHAR type holding at most ``length`` code points."""

    length: int

    def __str__(self) -> str:
        return f"VARCHAR({self.length})"


@dataclass(frozen=True)
class Numeric:
    """SQL NUMERIC type with ``precision`` total digits and ``scale`` decimal places."""

    precision: int
    scale: int

    def __str__(self) -> str:
        return f"NUMERIC({self.precision},{self.scale})"


TIMESTAMP = "TIMESTAMP"
PRICE = Numeric(20, 8)
AMOUNT = Numeric(30, 2)
PERCENTAGE = Numeric(10, 4)

# Staging columns in table order, with the SQL types that relational consumers expect.
# In Spark, numbers remain doubles and source timestamps remain strings until export.
DECLARED_TYPES: dict[str, Varchar | Numeric | str] = {
    "id": Varchar(100),
    "symbol": Varchar(20),
    "name": Varchar(255),
    "image": "TEXT",
    "current_price": PRICE,
    "market_cap": AMOUNT,
    "market_cap_rank": "INTEGER",
    "total_volume": AMOUNT,
    "high_24h": PRICE,
    "low_24h": PRICE,
    "price_change_24h": PRICE,
    "price_change_percentage_24h": PERCENTAGE,
    "market_cap_change_24h": AMOUNT,
    "market_cap_change_percentage_24h": PERCENTAGE,
    "circulating_supply": AMOUNT,
    "total_supply": AMOUNT,
    "max_supply": AMOUNT,
    "ath": PRICE,
    "ath_change_percentage": PERCENTAGE,
    "ath_date": TIMESTAMP,
    "atl": PRICE,
    "atl_change_percentage": PERCENTAGE,
    "atl_date": TIMESTAMP,
    "last_updated": TIMESTAMP,
    "market_cap_category": Varchar(20),
    "price_volatility_24h": PERCENTAGE,
    "distance_from_ath_pct": PERCENTAGE,
    "volume_to_mcap_ratio": Numeric(10, 6),
    "processed_at": TIMESTAMP,
    "record_hash": "BIGINT",
}
STAGING_COLUMNS = tuple(DECLARED_TYPES)

# Numeric attributes that may arrive as arbitrary strings.
NUMERIC_TEXT_COLUMNS = (
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
    "market_cap_change_24h",
    "market_cap_change_percentage_24h",
    "circulating_supply",
    "total_supply",
    "max_supply",
    "ath",
    "atl",
)

# Attributes of an asset record in the market listing, with their types in the raw history.
RECORD_ATTRIBUTES = {
    "id": "string",
    "symbol": "string",
    "name": "string",
    "image": "string",
    "current_price": "string",
    "market_cap": "string",
    "market_cap_rank": "string",
    "total_volume": "string",
    "high_24h": "string",
    "low_24h": "string",
    "price_change_24h": "string",
    "price_change_percentage_24h": "string",
    "market_cap_change_24h": "string",
    "market_cap_change_percentage_24h": "string",
    "circulating_supply": "string",
    "total_supply": "string",
    "max_supply": "string",
    "ath": "string",
    "ath_change_percentage": "double",
    "ath_date": "string",
    "atl": "string",
    "atl_change_percentage": "double",
    "atl_date": "string",
    "last_updated": "string",
    "fully_diluted_valuation": "double",
    "price_change_percentage_7d": "double",
    "price_change_percentage_30d": "double",
    "roi": "struct<times: double, currency: string, percentage: double>",
}


def ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


INPUT_SCHEMAS = {
    "market_snapshots": ddl({"fetched_at": "timestamp_ntz", **RECORD_ATTRIBUTES}),
    "api_pages": (
        "request_id bigint, fetched_at timestamp_ntz, vs_currency string, page int, "
        "per_page int, received_at timestamp_ntz, http_status int, body string"
    ),
    "landed_files": (
        "file_path string, landing_root string, size_bytes bigint, modified_at timestamp_ntz"
    ),
    "raw_files": "file_path string, landing_root string, modified_at timestamp_ntz, content binary",
    "run_log": (
        "run_id bigint, run_timestamp timestamp_ntz, stage string, status string, "
        "records_processed int, duration_seconds decimal(10,2), error_message string, "
        "metadata string"
    ),
    "stage_reports": (
        "report_id bigint, reported_at timestamp_ntz, stage string, status string, "
        "records_processed int, duration_seconds decimal(18,3), error_message string, "
        "metadata string"
    ),
    "exchange_ticks": (
        "tick_id bigint, asset_id string, venue string, traded_at timestamp_ntz, "
        "received_at timestamp_ntz, price double, quantity double"
    ),
    "alert_rules": (
        "rule_id bigint, user_id bigint, asset_id string, direction string, threshold double, "
        "created_at timestamp_ntz, expires_at timestamp_ntz"
    ),
    "portfolio_trades": (
        "trade_id bigint, portfolio_id bigint, asset_id string, traded_at timestamp_ntz, "
        "booked_at timestamp_ntz, quantity decimal(28,8), price double, fee double"
    ),
    "tracked_assets": (
        "asset_id string, categories array<string>, min_price double, max_price double"
    ),
}
