"""Column expressions for the message text format.

A message is six `;`-separated fields with no quoting:
`edge_id;serial_number;third;ts;depth;value`. The third field is never read.
All expressions are built-in Spark functions, so they run inside whole-stage
code generation; none of them raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = ";"

# An event time as written by the producers: date, time, and an optional
# fraction of 1 to 6 digits.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# A decimal number with an optional sign and exponent, or NaN.
NUMBER_PATTERN = r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn])$"

MINUTE_LABEL_FORMAT = "yyyyMMddHHmm"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around event times and measures: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(as_column(c), F.lit(WHITE_SPACE))


def split_fields(text: Column | str) -> Column:
    """Split message text on `;`, keeping empty fields, with no trimming."""
    return F.split(as_column(text), FIELD_SEPARATOR, -1)


def field(parts: Column, position: int) -> Column:
    """Field `position` (counting from 1); NULL when the message is shorter."""
    return F.get(parts, position - 1)


def parse_event_time(text: Column | str) -> Column:
    """Event time from text, as a UTC timestamp; NULL unless well formed and valid."""
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(EVENT_TIME_PATTERN), trimmed.try_cast("timestamp"))


def parse_measure(text: Column | str) -> Column:
    """A measure as double: decimal text (exponent allowed) or NaN; else NULL."""
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def time_bucket(ts: Column | str) -> Column:
    """The minute of `ts` as a twelve-character label `yyyyMMddHHmm`; sorts in time order."""
    return F.date_format(as_column(ts), MINUTE_LABEL_FORMAT)


def to_millis(ts: Column | str) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return F.date_trunc("millisecond", as_column(ts))


def epoch_hour(ts: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 UTC, rounded down."""
    return F.floor(F.unix_micros(as_column(ts)) / F.lit(3_600_000_000)).cast("long")


def is_alarm(value: Column | str, threshold: float) -> Column:
    """Strictly above the threshold. NaN counts (it orders above every number); NULL does not."""
    return F.coalesce(as_column(value) > F.lit(threshold), F.lit(False))


def measure_text(c: Column | str) -> Column:
    """A double written so that it reads back to the same value; NULL as empty text.

    Infinity has no decimal form; a number too large for a double reads back as it.
    """
    value = as_column(c)
    text = (F.when(value == float("inf"), F.lit("1e999")).when(value == float("-inf"), F.lit("-1e999"))
            .otherwise(value.cast("string")))
    return F.coalesce(text, F.lit(""))
