"""Scalar column functions: parsing dirty text, dates, quarters and storage casts."""

from cyclescope.functions.scalars import (
    NUMBER_PATTERN,
    OBSERVATION_DATE_FORMATS,
    OFFSET_TIMESTAMP_FORMAT,
    SIGNED_NUMBER_PATTERN,
    as_decimal,
    as_float32,
    format_regex,
    is_number,
    label_year,
    month_end,
    null_if_blank,
    out_of_range,
    parse_date,
    quarter_label,
    quarter_start,
    round_half_even,
    to_number,
    utc_date,
    year_start,
)

__all__ = [
    "NUMBER_PATTERN",
    "OBSERVATION_DATE_FORMATS",
    "OFFSET_TIMESTAMP_FORMAT",
    "SIGNED_NUMBER_PATTERN",
    "as_decimal",
    "as_float32",
    "format_regex",
    "is_number",
    "label_year",
    "month_end",
    "null_if_blank",
    "out_of_range",
    "parse_date",
    "quarter_label",
    "quarter_start",
    "round_half_even",
    "to_number",
    "utc_date",
    "year_start",
]
