"""Column expressions shared by the jobs; and helpers that all stay inside the JVM."""

from salesflow.functions.dates import day_text, epoch_seconds, month_end, month_start, with_parsed_day
from salesflow.functions.lookup import map_lookup
from salesflow.functions.numeric import present, round_half_even, round_half_up
from salesflow.functions.random import choice, lognormal, uniform, uniform_int, uuid_text

__all__ = [
    "choice",
    "day_text",
    "epoch_seconds",
    "lognormal",
    "map_lookup",
    "month_end",
    "month_start",
    "present",
    "round_half_even",
    "round_half_up",
    "uniform",
    "uniform_int",
    "uuid_text",
    "with_parsed_day",
]
