"""Stock-out recurrence against a direct computation of the gaps between starts."""

import datetime as dt

from shelfwatch.operators import episodes as E


def test_mean_gap_matches_consecutive_gaps(spark):
    d = dt.date
    starts = {1: [d(2026, 1, 5), d(2026, 1, 9), d(2026, 2, 2), d(2026, 3, 1)],
              2: [d(2026, 2, 10)],
              3: [d(2026, 1, 1), d(2026, 1, 1) + dt.timedelta(days=31)]}
    rows = [(item, s) for item, ss in starts.items() for s in ss]
    episodes = spark.createDataFrame(rows, "item_id long, start_date date")
    got = {r["item_id"]: r for r in E.stockout_recurrence(episodes).collect()}
    for item, ss in starts.items():
        ss = sorted(ss)
        gaps = [(b - a).days for a, b in zip(ss, ss[1:])]
        assert got[item]["episodes"] == len(ss)
        assert got[item]["first_start"] == ss[0] and got[item]["last_start"] == ss[-1]
        if gaps:
            assert abs(got[item]["mean_gap_days"] - sum(gaps) / len(gaps)) < 1e-12
        else:
            assert got[item]["mean_gap_days"] is None
