"""Text expressions."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def loose_form(text: Column) -> Column:
    """Normalize text for matching by trimming spaces and uppercasing ASCII letters."""
    return ascii_upper(F.trim(text))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or null if there are none."""
    names = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return F.nullif(names, F.lit(""))
