"""Column-level helpers: predicates, time arithmetic and text rendering."""

from cadence.functions.predicates import flag, is_exactly, starts_with
from cadence.functions.render import inserted_row_text, login_event_text, order_outcome_text
from cadence.functions.time import (
    duration_us,
    micros,
    parse_utc_datetime,
    time_bucket,
    utc_date,
    utc_text,
)

__all__ = [
    "duration_us",
    "flag",
    "inserted_row_text",
    "is_exactly",
    "login_event_text",
    "micros",
    "order_outcome_text",
    "parse_utc_datetime",
    "starts_with",
    "time_bucket",
    "utc_date",
    "utc_text",
]
