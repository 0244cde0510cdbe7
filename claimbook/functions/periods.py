"""Parse years and quarters from folder names and convert between quarter labels and indexes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    last_day,
    lit,
    lpad,
    make_date,
    substring,
    substring_index,
    when,
)

from claimbook.schemas import NOT_AVAILABLE


def top_level_folder(path: Column) -> Column:
    """Return the top-level folder of a relative path."""
    return substring_index(path, "/", 1)


def folder_year(folder: Column) -> Column:
    """Return 2025 for ``2025_1T2025``; null unless the first token is one to nine digits."""
    first_token = substring_index(folder, "_", 1)
    return when(first_token.rlike(r"^[0-9]{1,9}\z"), first_token.cast("int"))


def folder_quarter(folder: Column) -> Column:
    """Return ``1T2025`` for ``2025_1T2025_extra``, or ``N/A`` if there is no second token."""
    second_token = substring_index(substring_index(folder, "_", 2), "_", -1)
    return when(folder.contains("_"), second_token).otherwise(NOT_AVAILABLE)


def quarter_index(label: Column) -> Column:
    """Return the number of quarters since year 0, so consecutive quarters always differ by 1.

    Returns null unless the label is a calendar quarter such as ``3T2025``. Four-digit years allow
    at most 40,000 quarters, which bounds the size of any per-company data keyed by quarter.
    """
    year = substring(label, 3, 4).cast("int")
    quarter = substring(label, 1, 1).cast("int")
    return when(label.rlike(r"^[1-4]T[0-9]{4}\z"), year * 4 + quarter - 1)


def year_from_quarter_index(index: Column) -> Column:
    return floor(index / 4).cast("int")


def quarter_of_year(index: Column) -> Column:
    return index % 4 + 1


def quarter_label(index: Column) -> Column:
    year = lpad(year_from_quarter_index(index).cast("string"), 4, "0")
    return concat(quarter_of_year(index).cast("string"), lit("T"), year)


def quarter_last_day(index: Column) -> Column:
    return last_day(
        make_date(year_from_quarter_index(index), quarter_of_year(index) * 3, lit(1))
    )
