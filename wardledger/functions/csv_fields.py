"""CSV line parsing with strict quoting rules.

`from_csv` silently repairs malformed quoting, so it can't identify the lines to quarantine.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers avoid backtracking and stack overflows on long fields.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_UNQUOTED_FIELD = r'(?!")[^,]*+'
_FIELD = f"(?:{_QUOTED_FIELD}|{_UNQUOTED_FIELD})"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed.

    A field that starts with a double quote must end with its closing quote. Quotes elsewhere and
    backslashes are literal characters.
    """
    has_valid_quoting = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a `split_fields` field and unescape the quotes within."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def is_integer(text: Column) -> Column:
    return text.rlike(r"\A[+-]?[0-9]++\z")


def is_plain_number(text: Column) -> Column:
    """Check for an integer with an optional fractional part, excluding scientific notation."""
    return text.rlike(r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z")
