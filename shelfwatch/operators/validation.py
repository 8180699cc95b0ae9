"""Input checks that fail early with every problem named at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ..config import STOCK_COLUMNS

FEED_REQUIRED = ("obs_ts", "item_id", "own_stock", *STOCK_COLUMNS)
PANEL_REQUIRED = ("obs_date", "item_id", "own_stock", *STOCK_COLUMNS)


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; lists all of them."""


def require_columns(df: DataFrame, required: Sequence[str], what: str = "input") -> DataFrame:
    """Return ``df`` unchanged if it has every required column, else raise naming all missing."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks columns: {', '.join(missing)}")
    return df
