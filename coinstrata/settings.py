"""Business rules applied in the silver and gold layers."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import datetime

# Default UTC timestamp for named query output, fixed to keep results reproducible.
DEFAULT_RUN_TIME = datetime(2025, 3, 6, 9, 30)

# The currency of the listings that feed staging and gold.
BASE_CURRENCY = "usd"


@dataclass(frozen=True)
class MarketRules:
    """Thresholds for classifying assets into market cap segments, trend bands and liquidity bands."""

    last_large_cap_rank: int = 10
    last_mid_cap_rank: int = 50
    missing_rank: int = 999
    missing_supply: float = 0.0
    last_mart_rank: int = 50
    strong_move_pct: float = 10.0
    high_liquidity_ratio: float = 0.5
    medium_liquidity_ratio: float = 0.1

    def __post_init__(self) -> None:
        if not self.last_large_cap_rank <= self.last_mid_cap_rank < self.missing_rank:
            raise ValueError(
                "segment ranks must rise from large cap to mid cap to missing_rank"
            )
        if self.medium_liquidity_ratio > self.high_liquidity_ratio:
            raise ValueError(
                "medium_liquidity_ratio must not exceed high_liquidity_ratio"
            )

    @classmethod
    def from_toml(cls, path: str) -> MarketRules:
        """Load rules from a flat TOML file, using defaults for any omitted keys."""
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))


DEFAULT_RULES = MarketRules()
