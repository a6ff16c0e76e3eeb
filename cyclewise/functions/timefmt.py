"""Event-time expressions: one whole-second, zoneless timeline for all feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zoneless(value: dt.datetime) -> Column:
    """A literal for a plant-local time."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def to_second(ts: Column | str) -> Column:
    """Truncate a timestamp to the whole second (the fraction is dropped, never rounded)."""
    local = _col(ts).cast("timestamp_ntz")
    return local - F.make_dt_interval(secs=F.date_part(F.lit("SECOND"), local) % 1)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a zoneless timestamp, independent of the session zone."""
    return seconds_between(F.expr(EPOCH_NTZ), ts)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """The zoneless time so many whole seconds after 1970-01-01."""
    return F.expr(EPOCH_NTZ) + (_col(seconds) * F.expr("INTERVAL '1' SECOND"))


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Index of the fixed-width time bucket holding ``ts``."""
    return F.floor(epoch_seconds(ts) / F.lit(bucket_seconds)).cast("long")


def seconds_between(a: Column | str, b: Column | str) -> Column:
    """Whole seconds from ``a`` to ``b`` (negative when b is earlier), null if either is null.

    The difference of two zoneless times does not pass through the session's time zone.
    """
    passed = _col(b).cast("timestamp_ntz") - _col(a).cast("timestamp_ntz")
    return passed.cast("interval second").cast("long")


def hour_start(ts: Column | str) -> Column:
    """The clock hour that holds a zoneless whole-second time."""
    into = F.pmod(epoch_seconds(ts), F.lit(3600))
    return _col(ts) - F.make_dt_interval(secs=into)


def _digits(text: Column, max_len: int | None) -> Column:
    """True when ``text`` is 1..max_len ASCII digits (any length >= 1 when max_len is None)."""
    n = F.length(text)
    ok = (n >= 1) & (F.translate(text, "0123456789", "") == "")
    return ok if max_len is None else ok & (n <= max_len)


def has_no_event_time(date_col: str, time_col: str) -> Column:
    """True where ``with_event_time`` gives a reason instead of a time. As a filter this is one match a
    row; a filter on the reason would repeat the whole parse."""
    shape = r"\A *([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9](\.[0-9]+)? *\z"
    return F.col(date_col).isNull() | F.col(time_col).isNull() | ~F.col(time_col).rlike(shape)


def with_event_time(df: DataFrame, date_col: str, time_col: str, ts_out: str, reason_out: str) -> DataFrame:
    """Add the event time formed from a date column and an ``H:M:S[.f]`` text, and the reason
    when it cannot be formed (``null_date``, ``null_time`` or ``bad_time``, first that applies).

    Blanks around the text are ignored; each field has one or two digits, the optional fraction
    one or more; hour 0-23, minute and second 0-59; the fraction is dropped. Plain string
    functions (no regular expression) in staged projections, so every piece is computed once
    per row and the parse stays cheap in the scan stage.
    """
    t = F.trim(F.col(time_col))
    staged = df.withColumns({
        "_tt": t,
        "_colons": F.length(t) - F.length(F.replace(t, F.lit(":"), F.lit(""))),
    }).withColumns({
        "_h_text": F.substring_index("_tt", ":", 1),
        "_m_text": F.substring_index(F.substring_index("_tt", ":", 2), ":", -1),
        "_sec_field": F.substring_index("_tt", ":", -1),
    }).withColumns({
        "_s_text": F.substring_index("_sec_field", ".", 1),
        "_dot": F.instr(F.col("_sec_field"), "."),
    })
    fraction = F.substring(F.col("_sec_field"), F.col("_dot") + 1, F.length("_sec_field"))
    shaped = (
        (F.col("_colons") == 2)
        & _digits(F.col("_h_text"), 2) & _digits(F.col("_m_text"), 2) & _digits(F.col("_s_text"), 2)
        & ((F.col("_dot") == 0) | _digits(fraction, None))
    )
    staged = staged.withColumn("_shaped", F.coalesce(shaped, F.lit(False))).withColumns({
        "_h": F.when(F.col("_shaped"), F.col("_h_text").cast("int")),
        "_m": F.when(F.col("_shaped"), F.col("_m_text").cast("int")),
        "_s": F.when(F.col("_shaped"), F.col("_s_text").cast("int")),
    })
    valid = F.coalesce(
        F.col("_shaped") & F.col("_h").between(0, 23) & F.col("_m").between(0, 59) & F.col("_s").between(0, 59),
        F.lit(False),
    )
    d = F.col(date_col)
    staged = staged.withColumn(
        reason_out,
        F.when(d.isNull(), F.lit("null_date"))
        .when(F.col(time_col).isNull(), F.lit("null_time"))
        .when(~valid, F.lit("bad_time")),
    )
    seconds = F.col("_h") * 3600 + F.col("_m") * 60 + F.col("_s")
    staged = staged.withColumn(
        ts_out,
        F.when(F.col(reason_out).isNull(), F.timestamp_add("SECOND", seconds, d.cast("timestamp_ntz"))),
    )
    return staged.drop("_tt", "_colons", "_h_text", "_m_text", "_sec_field", "_s_text", "_dot", "_shaped",
                       "_h", "_m", "_s")
