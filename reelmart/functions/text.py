"""Column expressions for formatting names and labels and cleaning text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions import ColumnOrName, as_column


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace the empty string with null. Whitespace-only strings are left unchanged."""
    return F.nullif(text, F.lit(""))


def null_to_blank(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def full_name(
    first_name: ColumnOrName = "first_name", last_name: ColumnOrName = "last_name"
) -> Column:
    """Concatenate the first and last name with a space, without trimming. Return null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def title_case(text: ColumnOrName) -> Column:
    """Trim spaces and capitalize each word. Words are delimited by spaces only, not by hyphens or apostrophes."""
    return F.initcap(F.trim(text))


def store_label(store_id: ColumnOrName) -> Column:
    """Format a store id as a label such as ``Store 1``."""
    return F.concat(F.lit("Store "), as_column(store_id).cast("string"))


def month_label(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Format a year and month as a label such as ``2005-05``."""
    return F.concat(
        as_column(year).cast("string"),
        F.lit("-"),
        F.lpad(as_column(month).cast("string"), 2, "0"),
    )
