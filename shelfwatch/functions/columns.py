"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a plain decimal number: optional sign, digits, optional
# fraction with a point.  Decimal commas, exponents and words are rejected.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Date and time layouts accepted from uploads, tried in this order.
UPLOAD_TIME_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "dd.MM.yyyy",
)

# Text that stands for "no value" in item and SKU names.
EMPTY_TEXT = ("", "nan", "None")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; everything else is kept."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def stock_value(c: str | Column) -> Column:
    """A stock measure made total: NULL and NaN count as 0."""
    return F.coalesce(nan_to_null(c), F.lit(0.0))


def round_half_even(x: Column, digits: int = 0) -> Column:
    """Round the binary value half to even, as NumPy does.

    ``bround`` rounds the decimal representation instead, which differs on
    values such as 1.015; scaling and ``rint`` matches the binary rule.
    """
    if digits == 0:
        return F.rint(x)
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def parse_decimal(text: str | Column) -> Column:
    """Trimmed text read as a decimal number with a point, else NULL."""
    t = F.trim(col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_upload_time(text: str | Column) -> Column:
    """Trimmed text read in one of the upload layouts, else NULL.

    The text is read as UTC and counted from the epoch, so that hours which the session's
    time zone skips or repeats stay as written.
    """
    t = F.concat(F.trim(col(text)), F.lit("Z"))
    parsed = F.coalesce(*[F.try_to_timestamp(t, F.lit(f"{fmt}X")) for fmt in UPLOAD_TIME_FORMATS])
    seconds = F.unix_micros(parsed).cast("decimal(18,0)") / F.lit(1_000_000)
    return (F.lit("1970-01-01").cast("timestamp_ntz")
            + F.make_dt_interval(secs=seconds.cast("decimal(18,6)")))


def key_analysis(text: str | Column) -> Column:
    """Item key for analysis: a decimal number truncated toward zero, exact at any length."""
    t = F.trim(col(text))
    whole = F.regexp_replace(t, r"[.].*$", "")
    return F.when(t.rlike(DECIMAL_PATTERN), F.when(whole.isin("", "+", "-"), F.lit(0).cast("long"))
                  .otherwise(whole.try_cast("long")))


def key_storage(text: str | Column) -> Column:
    """Item key for storage: trimmed, one trailing '.0' removed, digits only."""
    t = F.regexp_replace(F.trim(col(text)), r"\.0$", "")
    return F.when(t.rlike(r"^[0-9]+$"), t)


def key_lookup(text: str | Column) -> Column:
    """Item key for lookups: the integer text if it parses, else the trimmed text."""
    return F.coalesce(key_analysis(text).cast("string"), F.trim(col(text)))


def clean_text(c: str | Column) -> Column:
    """Trimmed text, NULL when it is empty or a placeholder for nothing."""
    t = F.trim(col(c))
    return F.when(~t.isin(*EMPTY_TEXT), t)


def weekday(d: str | Column) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(col(d))


def is_weekend(d: str | Column) -> Column:
    return weekday(d) >= 5


def age_bucket(days_ago: Column, variant: str) -> Column:
    """Bucket of days between a start and the work date.

    ``threshold``: 0, 1-40, 41-90 and older (a missing start is older).
    ``zero``: 0-40 folds into 1-40, and a missing start is unknown.
    """
    if variant == "threshold":
        return (F.when(days_ago.isNull(), ">90")
                .when(days_ago <= 0, "0")
                .when(days_ago <= 40, "1-40")
                .when(days_ago <= 90, "41-90")
                .otherwise(">90"))
    if variant == "zero":
        return (F.when(days_ago.isNull(), "unknown")
                .when(days_ago <= 40, "1-40")
                .when(days_ago <= 90, "41-90")
                .otherwise(">90"))
    raise ValueError(f"unknown age variant {variant!r}")


def ordered_names(flags: list[tuple[str, Column]], sep: str = ", ") -> Column:
    """Join the names whose flag is true, in the given order."""
    names = F.array(*[F.when(flag, F.lit(name)) for name, flag in flags])
    return F.array_join(F.filter(names, lambda x: x.isNotNull()), sep)
