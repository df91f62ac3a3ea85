"""Text normalisation for dimension attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_blanks(c) -> Column:
    """Remove leading and trailing white space; inner text and Unicode stay."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalise_code(c) -> Column:
    """Blank-stripped and upper-cased, so spelling in case and blanks does not split a value."""
    return F.upper(strip_blanks(c))
