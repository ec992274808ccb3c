"""Column expressions shared by every job: missing values, parsing, measures."""

from shelterstar.functions.measures import (
    age_band,
    as_of_column,
    calendar_age_key,
    days_between,
    life_stage,
    percent_of,
    ratio,
    run_date_in_zone,
    strip_text,
    wallclock_micros,
)
from shelterstar.functions.missing import MISSING_TOKENS, is_missing, is_token, null_if_missing
from shelterstar.functions.parsing import (
    month_number,
    more_than_two_pieces,
    parse_export_date,
    parse_export_timestamp,
    parse_int,
    parse_iso_date,
    parse_iso_timestamp,
    split_pieces,
)

__all__ = [
    "MISSING_TOKENS",
    "age_band",
    "as_of_column",
    "calendar_age_key",
    "days_between",
    "is_missing",
    "is_token",
    "life_stage",
    "month_number",
    "more_than_two_pieces",
    "null_if_missing",
    "parse_export_date",
    "parse_export_timestamp",
    "parse_int",
    "parse_iso_date",
    "parse_iso_timestamp",
    "percent_of",
    "ratio",
    "run_date_in_zone",
    "split_pieces",
    "strip_text",
    "wallclock_micros",
]
