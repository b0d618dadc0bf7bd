"""Column expressions built from Spark's own functions (no Python UDFs)."""

from dockflow.functions.payload import decoded_text, is_json_object, json_array_elements, json_array_size
from dockflow.functions.timeparts import utc_date, utc_hour, local_date, local_hour, epoch_ms_to_timestamp
from dockflow.functions.flags import is_open, is_true
from dockflow.functions.order import newest_order, window_start

__all__ = [
    "decoded_text",
    "json_array_elements",
    "json_array_size",
    "is_json_object",
    "utc_date",
    "utc_hour",
    "local_date",
    "local_hour",
    "epoch_ms_to_timestamp",
    "is_open",
    "is_true",
    "newest_order",
    "window_start",
]
