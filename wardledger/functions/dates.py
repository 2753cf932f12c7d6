"""Strict parsing of dates in mixed formats, and date arithmetic that ignores time zones."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardledger.functions.text import ascii_upper

# Date formats found in raw extracts. A single column may mix them.
DATE_FORMATS = {"iso": "yyyy-MM-dd", "us": "MM/dd/yyyy", "short": "dd-MMM-yy"}
DATE_PATTERNS = tuple(DATE_FORMATS.values())

# As in POSIX strptime, two-digit years at or above the pivot map to 19xx and the rest to 20xx.
_CENTURY_PIVOT = "69"
_MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
_FIELD_REGEXES = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
}
_FIELD = re.compile("|".join(_FIELD_REGEXES))


def parse_date_as(text: Column, pattern: str) -> Column:
    """Parse a date that exactly matches a pattern of yyyy, yy, MMM, MM and dd, or return null.

    `to_date` goes through a timestamp in the session time zone and reads every two-digit year as
    20xx, so the fields are put in ISO order and cast instead.
    """
    fields = {
        match.group(): F.substring(text, match.start() + 1, len(match.group()))
        for match in _FIELD.finditer(pattern)
    }
    if sorted(name[0] for name in fields) != ["M", "d", "y"]:
        raise ValueError(
            f"Date pattern {pattern!r} needs one year, one month and one day"
        )

    if "yy" in fields:
        century = F.when(fields["yy"] >= _CENTURY_PIVOT, "19").otherwise("20")
        fields["yyyy"] = F.concat(century, fields["yy"])
    if "MMM" in fields:
        month_number = F.find_in_set(
            ascii_upper(fields["MMM"]), F.lit(",".join(_MONTHS))
        )
        fields["MM"] = month_number.cast("string")

    regex = _FIELD.sub(lambda match: _FIELD_REGEXES[match.group()], re.escape(pattern))
    iso_text = F.concat_ws("-", fields["yyyy"], fields["MM"], fields["dd"])
    return F.when(text.rlike(rf"\A{regex}\z"), iso_text.try_cast("date"))


def parse_date(text: Column, patterns: Iterable[str] = DATE_PATTERNS) -> Column:
    """Parse a date with the first matching pattern. Padded text and invalid dates return null."""
    return F.coalesce(*[parse_date_as(text, pattern) for pattern in patterns])


def stay_days() -> Column:
    """Return days from admission to discharge: null if either is missing, negative if reversed."""
    return F.datediff("discharge_date", "admission_date")


def valid_stay_days() -> Column:
    """Return the length of stay in days, or null if it is negative."""
    return F.when(stay_days() >= 0, stay_days())


def admission_month() -> Column:
    """Truncate the admission date to the first day of the month."""
    return F.trunc("admission_date", "month").alias("admission_month")


def full_days_between(start: Column, end: Column) -> Column:
    """Return the number of full 24-hour days between two `TIMESTAMP_NTZ` values."""
    return F.extract(F.lit("DAY"), end - start)
