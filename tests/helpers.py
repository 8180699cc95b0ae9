"""Small hand-built inputs for the boundary tests."""

import datetime as dt

from shelfwatch.sources.tables import FEED_SCHEMA, PANEL_SCHEMA


def days(start: str, n: int, business: bool = True) -> list[dt.date]:
    """``n`` consecutive (business) days from ``start``."""
    d, out = dt.date.fromisoformat(start), []
    while len(out) < n:
        if not business or d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def panel(spark, rows):
    """Panel rows from (item_id, date, own, c1, c2, c3, c4[, prices...]) tuples."""
    full = []
    for r in rows:
        item, d, own, c1, c2, c3, c4, *prices = r
        prices = (list(prices) + [0.0] * 4)[:4]
        full.append((item, d, float(own), float(c1), float(c2), float(c3), float(c4),
                     *[float(p) if p is not None else None for p in prices],
                     d.weekday(), f"item {item}", None, None))
    return spark.createDataFrame(full, PANEL_SCHEMA)


def series(item, dates, own, c1=None, c2=None, c3=None, c4=None):
    n = len(dates)
    cols = [c if c is not None else [0.0] * n for c in (c1, c2, c3, c4)]
    return [(item, dates[i], own[i], cols[0][i], cols[1][i], cols[2][i], cols[3][i])
            for i in range(n)]


def feed(spark, rows):
    """Feed rows from dicts; missing fields are NULL, active flag defaults to active."""
    names = FEED_SCHEMA.fieldNames()
    out = []
    for r in rows:
        r = {"active_flag": "Да", **r}
        out.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(out, FEED_SCHEMA)
