"""Market configuration.

A market is data, not code: its country, region and currency tags, the column of
the rate table that converts its currency, the landing directory and file format
of its feed, whether empty or ``null`` text in its files means a missing value, and
the names that its files give to fields, where they differ from the other markets'.
Adding a market means adding an entry here, or passing it to the jobs that take ``markets``.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Market:
    code: str
    region: str
    currency: str
    rate_column: str
    file_format: str
    # CSV exports write missing values as empty fields or the text ``null``.
    blank_is_null: bool
    # Feed columns by the name of their field in the market's Parquet or JSON files.
    field_names: dict[str, str] = field(default_factory=dict, hash=False)

    @property
    def landing_prefix(self) -> str:
        return f"sales/source={self.code}/format={self.file_format}/"


# Country, region, currency and the usd2xxx rate column of each market.
MARKETS = {
    "IN": Market("IN", "APAC", "INR", "usd2inr", "csv", True),
    "US": Market("US", "NA", "USD", "usd2usd", "parquet", False),
    "FR": Market("FR", "EU", "EUR", "usd2eu", "json", False),
}


def market(code: str) -> Market:
    try:
        return MARKETS[code]
    except KeyError:
        raise ValueError(f"unknown market {code!r}; known: {sorted(MARKETS)}") from None
