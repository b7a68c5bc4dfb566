"""Column expressions shared by the operators: task keys, JSON meta, rounding, time."""

from usagelens.functions.meta import meta_fields
from usagelens.functions.rounding import round_half_up_double, round_mean_half_up
from usagelens.functions.tasks import (
    DEFAULT_TASK_PATTERN,
    EXPLICIT_TASK_PATTERN,
    extract_explicit_task,
    extract_task_id,
    first_word,
    trim_unicode,
)
from usagelens.functions.time import day_bucket, epoch_millis_to_ts, iso_instant

__all__ = [
    "DEFAULT_TASK_PATTERN",
    "EXPLICIT_TASK_PATTERN",
    "day_bucket",
    "epoch_millis_to_ts",
    "first_word",
    "iso_instant",
    "meta_fields",
    "round_half_up_double",
    "round_mean_half_up",
    "trim_unicode",
]
