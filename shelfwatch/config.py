"""Column names, competitor order and the three episode profiles."""

from __future__ import annotations

from dataclasses import dataclass

# Competitors, always in this order; their stock and price columns follow it.
COMPETITORS: tuple[str, ...] = ("c1", "c2", "c3", "c4")
STOCK_COLUMNS: tuple[str, ...] = tuple(f"stock_{c}" for c in COMPETITORS)
PRICE_COLUMNS: tuple[str, ...] = tuple(f"price_{c}" for c in COMPETITORS)
MEASURE_COLUMNS: tuple[str, ...] = ("own_stock",) + STOCK_COLUMNS
TEXT_COLUMNS: tuple[str, ...] = ("item_name", "sku_code", "sku_name")

# The feed's marker of an active item (exact text, case and spaces matter).
ACTIVE_FLAG = "Да"

# Status labels used by stored loss reports: current and finished.
STATUS_CURRENT = "Текущая"
STATUS_FINISHED = "Завершилась"

# Unit label of the readable arrival log ("pieces").
UNIT_LABEL = "шт"

# Cleaning parameters.
DEFAULT_CUTOFF = "2025-01-01"
SMALL_STOCK = 10.0
BIG_STOCK = 100.0
GAP_RETURN_TOLERANCE = 0.05
MAX_GAP_ROWS = 2

# Detection parameters.
ELIGIBILITY_WINDOW_DAYS = 30
DEMAND_DIVISOR = 20.0
MIN_DEMAND = 5.0
DAYS_PER_MONTH = 30.0
MIN_REPORT_DAYS = 3


@dataclass(frozen=True)
class EpisodeProfile:
    """How episodes start and end, and which rows' restocks count.

    ``rule`` is ``"zero"`` (a run of own stock <= 0 that starts at exactly 0
    after an earlier row) or ``"threshold"`` (a run of own stock below the
    demand threshold).  ``arrival_window`` is ``"strict"`` (rows s+2 .. e-1)
    or ``"inclusive"`` (rows s+1 .. e), where s is the start row and e the
    recovery row.
    """

    name: str
    rule: str
    min_recent_rows: int
    arrival_share: float
    arrival_window: str
    age_variant: str
    volume_rounding: str
    lookback_days: int = 90
    arrival_min_units: float = 100.0


STRICT = EpisodeProfile(
    name="strict", rule="zero", min_recent_rows=5, arrival_share=0.2,
    arrival_window="strict", age_variant="zero", volume_rounding="truncate",
)
INCLUSIVE = EpisodeProfile(
    name="inclusive", rule="zero", min_recent_rows=5, arrival_share=0.2,
    arrival_window="inclusive", age_variant="zero", volume_rounding="truncate",
)
THRESHOLD = EpisodeProfile(
    name="threshold", rule="threshold", min_recent_rows=3, arrival_share=0.1,
    arrival_window="inclusive", age_variant="threshold", volume_rounding="round",
)

PROFILES = {p.name: p for p in (STRICT, INCLUSIVE, THRESHOLD)}


def profile(name_or_profile: str | EpisodeProfile) -> EpisodeProfile:
    if isinstance(name_or_profile, EpisodeProfile):
        return name_or_profile
    try:
        return PROFILES[name_or_profile]
    except KeyError:
        raise ValueError(f"unknown episode profile {name_or_profile!r}") from None
