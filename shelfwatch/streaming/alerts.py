"""Live alerts as cleaned panel days arrive: competitor restocks, and those of items we are out of.

Rows count in the order they were stored, and rows stored at the same time in date order, however
files and batches cut them.  A row stored after a later day of its item is late and ignored.

State per item holds where it stood before the newest storing time, and the rows of that time.  If
more of these rows arrive in a later batch, their alerts are worked out anew and appended under a
higher revision; readers take the last one.  So alerts go out at once, nothing in the sink is
rewritten, and the Parquet sink and the checkpoint make the output exactly-once across restarts.

Items share state by bucket, since a call of the state function costs more than an item's few rows.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..config import COMPETITORS
from ..sources.tables import STORED_PANEL_SCHEMA

ALERT_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("competitor", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("prev_stock", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    # First day of our own stock-out that the restock falls into, NULL if we were in stock.
    T.StructField("start_date", T.DateType()),
])
SINK_SCHEMA = T.StructType([*ALERT_SCHEMA.fields, T.StructField("stored_at", T.TimestampNTZType()),
                            T.StructField("revision", T.IntegerType())])
STATE_SCHEMA = T.StructType([T.StructField("standing", T.StringType())])
_STOCKS = ["own_stock", *[f"stock_{c}" for c in COMPETITORS]]
# A checkpoint holds for one number of buckets.
BUCKETS = 4096

# The state function runs in Python workers; shipping this module's code with
# it means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _follow(standing: dict | None, day: str, stocks: list[float]) -> dict:
    """Where an item stands after its next day: the day, its stocks, and our own stock-out if any.

    A stock-out begins at exactly 0 after an earlier row; ``out`` holds its first day and its rows so
    far.  Runs that begin otherwise count as none, up to the next row in stock.
    """
    own, out = stocks[0], None
    if own <= 0:
        if standing is None or own < 0 and standing["stocks"][0] > 0:
            out = [None, 1]
        elif standing["stocks"][0] > 0:
            out = [day, 1]
        else:
            out = [standing["out"][0], standing["out"][1] + 1]
    return {"day": day, "stocks": stocks, "out": out}


def _new_alerts(rows: Iterable[tuple], known: dict, share: float, min_units: float) -> list[tuple]:
    """Alerts for one item's new rows (storing time, day, stocks), as sink rows without the item; updates ``known``."""
    found: list[tuple] = []
    # Most storing times hold one row of an item, too few for a data frame of each.
    parts: dict[pd.Timestamp, list[list]] = {}
    for stored_at, *row in rows:
        if not pd.isna(stored_at):
            parts.setdefault(stored_at, []).append(row)
    for stored_at, part in sorted(parts.items()):
        time = stored_at.isoformat()
        if time < known["stored_at"]:
            continue
        if time > known["stored_at"]:
            for day, stocks in sorted(known["rows"].items()):
                known["before"] = _follow(known["before"], day, stocks)
            known |= {"stored_at": time, "rows": {}, "revision": -1}
        before = known["before"]
        for day, *stocks in part:
            # A row repeated within its storing time counts once.
            if before is None or day.isoformat() > before["day"]:
                known["rows"].setdefault(day.isoformat(), [0.0 if s is None or math.isnan(s) else s for s in stocks])
        known["revision"] += 1
        alerts = []
        for day, stocks in sorted(known["rows"].items()):
            now = _follow(before, day, stocks)
            # As in the strict episode profile, the first two rows of a stock-out only set the level.
            start = now["out"][0] if now["out"] and now["out"][1] > 2 else None
            for c, held, had in zip(COMPETITORS, stocks[1:], before["stocks"][1:] if before else []):
                if held - had >= min_units and held - had >= share * had:
                    alerts.append((c, dt.date.fromisoformat(day), had, held - had,
                                   start and dt.date.fromisoformat(start), stored_at, known["revision"]))
            before = now
        # A revision without alerts still has to replace the one before it.
        found += alerts or ([(None, None, None, None, None, stored_at, known["revision"])] if known["revision"] else [])
    return found


def _columns(rows: pd.DataFrame, *names: str) -> Iterator[tuple]:
    return zip(*[rows[c].tolist() for c in (*names, "stored_at", "obs_date", *_STOCKS)])


def _unseen() -> dict:
    return {"before": None, "stored_at": "", "rows": {}, "revision": -1}


def item_alerts(rows: pd.DataFrame, state: str | None, share: float, min_units: float) -> tuple[list[tuple], str]:
    """Alerts for one item's new rows, as sink rows without the item, and its new state."""
    known = json.loads(state) if state else _unseen()
    return _new_alerts(_columns(rows), known, share, min_units), json.dumps(known)


def bucket_alerts(batches: Iterable[pd.DataFrame], state: str | None, share: float,
                  min_units: float) -> tuple[list[tuple], str]:
    """Alerts for the new rows of a bucket's items, as sink rows, and the bucket's new state."""
    known = json.loads(state) if state else {}
    items: dict[int | None, list[tuple]] = {}
    for batch in batches:
        for item, *row in _columns(batch, "item_id"):
            items.setdefault(None if pd.isna(item) else item, []).append(row)
    found = [(item, *alert) for item, rows in items.items()
             for alert in _new_alerts(rows, known.setdefault(str(item), _unseen()), share, min_units)]
    return found, json.dumps(known)


def _alerts_fn(share: float, min_units: float):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        found, standing = bucket_alerts(batches, state.get[0] if state.exists else None, share, min_units)
        state.update((standing,))
        if found:
            yield pd.DataFrame(found, columns=SINK_SCHEMA.fieldNames())
    return fn


def start_live_alerts(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                      share: float = 0.2, min_units: float = 100.0,
                      files_per_batch: int | None = None) -> StreamingQuery:
    """Stream stored panel days from ``landing`` and append restock alerts to ``sink``."""
    reader = spark.readStream.schema(STORED_PANEL_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    panel = reader.parquet(landing).select("item_id", "obs_date", *_STOCKS, "stored_at")
    # Rows without an item get a bucket of their own: among others they would turn the keys into floats.
    bucket = F.when(F.col("item_id").isNull(), -1).otherwise(F.pmod(F.xxhash64("item_id"), F.lit(BUCKETS)))
    alerts = panel.withColumn("bucket", bucket).groupBy("bucket").applyInPandasWithState(
        _alerts_fn(share, min_units), SINK_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)
    return (alerts.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())


def _last_revisions(spark: SparkSession, sink: str) -> DataFrame:
    last = F.max("revision").over(Window.partitionBy("item_id", "stored_at"))
    return (spark.read.schema(SINK_SCHEMA).parquet(sink).withColumn("_last", last)
            .filter((F.col("revision") == F.col("_last")) & F.col("competitor").isNotNull()))


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """All competitor restocks."""
    return _last_revisions(spark, sink).select("item_id", "competitor", "obs_date", "prev_stock", "volume")


def read_missed_restocks(spark: SparkSession, sink: str) -> DataFrame:
    """Restocks of items that we were out of, with how long we had been."""
    return _last_revisions(spark, sink).filter(F.col("start_date").isNotNull()).select(
        "item_id", "competitor", "obs_date", "start_date",
        F.datediff("obs_date", "start_date").alias("days_out"), "volume")
