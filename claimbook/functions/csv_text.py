"""Column expressions for parsing the semicolon-delimited source CSV files.

Spark's CSV reader can't read ZIP archives, applies one header and one encoding to all files, and
doesn't distinguish records with too few fields from those with too many. The source files need
different handling in each case.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    upper,
    when,
)

from claimbook.functions.text import strip

# A field is quoted only if it starts with a quote; an unclosed quote extends to the end of the
# input. The patterns never backtrack and behave the same in Java and Python.
_AFTER_QUOTE = r'(?:[^"]++|"")*+"?+'
_QUOTED = f'"{_AFTER_QUOTE}'
QUOTED_FIELD = rf'"(?<![^;\n]"){_AFTER_QUOTE}'
_FIELD = rf"(?:{_QUOTED})?+[^;]*+"
RECORD = rf'(?:[^"\r\n]++|{QUOTED_FIELD}|"|\r(?!\n))++'

# Parse a quoted field as consecutive quoted segments: "a""b" is "a" and "b" joined by a quote.
_QUOTED_RUN = r'\G"([^"]*+)(?:(")(?=")|"?)'


def split_records(text: Column) -> Column:
    """Split text into records on unquoted line breaks, skipping empty lines."""
    return regexp_extract_all(text, lit(RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record on unquoted semicolons, preserving each field's quotes."""
    quote_aware = regexp_extract_all(concat(lit(";"), record), lit(f";({_FIELD})"), 1)
    return when(record.contains('"'), quote_aware).otherwise(split(record, ";"))


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes."""
    unquoted = regexp_replace(field, _QUOTED_RUN, "$1$2")
    return when(field.startswith('"'), unquoted).otherwise(field)


def header_names(header: Column) -> Column:
    """Return the unquoted, stripped, uppercased column names, or an empty array for null."""
    names = transform(
        transform(split_fields(header), unquote), lambda n: upper(strip(n))
    )
    return coalesce(names, array())
