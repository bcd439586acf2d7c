"""Column expressions shared by the order jobs: time parsing, matching keys, format checks, JSON."""

from orderlake.functions.formats import conforms_exact_layout, matches_strftime
from orderlake.functions.keys import folder_day, name_key, phone_key
from orderlake.functions.timeparse import creation_date, creation_day, creation_micros, creation_time, utc_date

__all__ = [
    "conforms_exact_layout",
    "creation_date",
    "creation_day",
    "creation_micros",
    "creation_time",
    "folder_day",
    "matches_strftime",
    "name_key",
    "phone_key",
    "utc_date",
]
