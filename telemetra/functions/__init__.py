"""Column-level functions: message text parsing and encoding, time labels."""

from telemetra.functions.text import (
    epoch_hour, field, is_alarm, time_bucket, parse_event_time, parse_measure,
    split_fields, strip_space, to_millis,
)

__all__ = [
    "epoch_hour", "field", "is_alarm", "time_bucket", "parse_event_time",
    "parse_measure", "split_fields", "strip_space", "to_millis",
]
