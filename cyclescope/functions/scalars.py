"""Column expressions for reading dirty text and shaping dates and measures.

Every function returns a native ``Column`` so it stays inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a number: optional minus, digits, optional fraction. The end is
# \z, since $ would also match before a final newline.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Same, but a leading plus sign is also accepted (web tables).
SIGNED_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Date formats of landed series observations, tried in this order.
OBSERVATION_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")
# Local timestamp with a UTC offset, as index price files stamp their rows.
OFFSET_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"

_FORMAT_TOKENS = {
    "yyyy": r"[0-9]{4}",
    "MM": r"[0-9]{2}",
    "dd": r"[0-9]{2}",
    "HH": r"[0-9]{2}",
    "mm": r"[0-9]{2}",
    "ss": r"[0-9]{2}",
    "XXX": r"[+-][0-9]{2}:[0-9]{2}",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_regex(fmt: str) -> str:
    """Anchored regular expression for the exact text shape of a datetime pattern.

    Spark's parser accepts some looser shapes (one-digit months, trailing text in
    legacy mode); guarding with the shape keeps "reads as this format" exact.
    """
    out, i = [], 0
    tokens = sorted(_FORMAT_TOKENS, key=len, reverse=True)
    while i < len(fmt):
        for tok in tokens:
            if fmt.startswith(tok, i):
                out.append(_FORMAT_TOKENS[tok])
                i += len(tok)
                break
        else:
            out.append(re.escape(fmt[i]))
            i += 1
    return "^" + "".join(out) + r"\z"


def to_number(c: Column | str, pattern: str = NUMBER_PATTERN) -> Column:
    """Text to double; anything but a plain decimal after trimming spaces is null.

    '.', '', 'NaN', '1,234.5' and '12.5d' all give null. A bare ``try_cast`` would
    read 'NaN' as NaN (which poisons ``avg``) and '12.5d' as 12.5.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(pattern), t.try_cast("double"))


def is_number(c: Column | str, pattern: str = NUMBER_PATTERN) -> Column:
    """True when the trimmed text is a plain decimal, false otherwise (null stays null)."""
    return F.trim(_col(c)).rlike(pattern)


def parse_date(c: Column | str, formats: Sequence[str] = OBSERVATION_DATE_FORMATS) -> Column:
    """Text to DATE by the first format whose exact shape it has; null if none reads."""
    c = _col(c)
    parsed = [F.when(c.rlike(format_regex(f)), F.try_to_date(c, f)) for f in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def utc_date(c: Column | str, fmt: str = OFFSET_TIMESTAMP_FORMAT) -> Column:
    """UTC calendar date of a local timestamp carrying its offset.

    '2020-03-31 21:00:00-05:00' gives 2020-04-01; midnight at +09:00 gives the
    previous day. The result does not depend on the session time zone: the
    instant is taken as epoch seconds and floored to whole days.
    """
    c = _col(c)
    ts = F.when(c.rlike(format_regex(fmt)), F.try_to_timestamp(c, F.lit(fmt)))
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def quarter_label(c: Column | str) -> Column:
    """Date to its calendar quarter label, 'YYYY-Qn'."""
    c = _col(c)
    return F.concat(F.year(c).cast("string"), F.lit("-Q"), F.quarter(c).cast("string"))


def quarter_start(label: Column | str) -> Column:
    """Quarter label 'YYYY-Qn' back to the first day of the quarter."""
    label = _col(label)
    year = F.substring(label, 1, 4).cast("int")
    q = F.substring(label, 7, 1).cast("int")
    return F.make_date(year, (q - 1) * 3 + 1, F.lit(1))


def label_year(label: Column | str) -> Column:
    """Year of a quarter label, as text (its first four characters)."""
    return F.substring(_col(label), 1, 4)


def year_start(year: Column | str) -> Column:
    """Year number to January 1 of that year."""
    return F.make_date(_col(year).cast("int"), F.lit(1), F.lit(1))


def month_end(c: Column | str) -> Column:
    """Date to the last day of its month."""
    return F.last_day(_col(c))


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round a floating measure: times 10^digits, nearest integer with ties to even, divided back."""
    scale = float(10**digits)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def as_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Store a measure as DECIMAL(precision, scale), rounding half up at the last place.

    A value too large for the type becomes null instead of failing the job;
    ``out_of_range`` finds such values so a job can report them.
    """
    return _col(c).try_cast(f"decimal({precision},{scale})")


def out_of_range(c: Column | str, precision: int, scale: int) -> Column:
    """True when a non-null value does not fit DECIMAL(precision, scale)."""
    return _col(c).isNotNull() & as_decimal(c, precision, scale).isNull()


def as_float32(c: Column | str) -> Column:
    """Narrow to a 32-bit float, as a FLOAT column stores it."""
    return _col(c).cast("float")


def null_if_blank(c: Column | str) -> Column:
    """Empty text becomes null; other text is kept as given."""
    c = _col(c)
    return F.when(c != F.lit(""), c)
