"""Render events and results as the one-line texts that monitoring consoles show.

These are plain string expressions, evaluated inside whole-stage code
generation; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.functions.time import micros, utc_text


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _text_or_null(x: Column) -> Column:
    return F.coalesce(x.cast("string"), F.lit("null"))


def login_event_text(user_id: str | Column = "user_id", event_type: str | Column = "event_type") -> Column:
    """``Event(<user>, <type>)``, the way a login event prints itself.

    The type passes through byte for byte. A NULL type prints as ``null`` and a
    NULL user as ``0``, which is what an integer read of a NULL gives.
    """
    return F.concat(
        F.lit("Event("),
        F.coalesce(_c(user_id).cast("string"), F.lit("0")),
        F.lit(", "),
        _text_or_null(_c(event_type)),
        F.lit(")"),
    )


def order_outcome_text(*fields: str | Column) -> Column:
    """``(f1,f2,...)``: a tuple printed with commas and no spaces."""
    return F.concat(F.lit("("), F.concat_ws(",", *[_text_or_null(_c(f)) for f in fields]), F.lit(")"))


def local_datetime_text(ts: str | Column) -> Column:
    """ISO local date-time text of an instant in UTC, with a literal ``T``.

    Seconds are omitted when they and the fraction are zero
    (``2024-03-01T10:01``); a fraction prints as milliseconds or microseconds,
    whichever is exact.
    """
    c = _c(ts)
    us = F.pmod(micros(c), F.lit(60_000_000))
    frac = F.pmod(micros(c), F.lit(1_000_000))
    whole, digits = utc_text(c), F.lpad(frac.cast("string"), 6, "0")
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(us == 0, F.regexp_replace(whole, ":00$", ""))
        .when(frac == 0, whole)
        .when(F.pmod(frac, F.lit(1000)) == 0, F.concat(whole, F.lit("."), F.substring(digits, 1, 3)))
        .otherwise(F.concat(whole, F.lit("."), digits))
    )


def inserted_row_text(*fields: str | Column, timestamps: tuple[str, ...] = ()) -> Column:
    """``+I[v1, v2, ...]``: an inserted result row as a row printer shows it.

    Fields named in ``timestamps`` render as ISO local date-times in UTC.
    """
    parts = []
    for f in fields:
        c = _c(f)
        if isinstance(f, str) and f in timestamps:
            parts.append(local_datetime_text(c))
        else:
            parts.append(_text_or_null(c))
    return F.concat(F.lit("+I["), F.concat_ws(", ", *parts), F.lit("]"))
