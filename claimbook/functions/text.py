"""Column expressions for whitespace, null markers, encodings and claim keyword matching."""

import operator
import unicodedata
from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    encode,
    is_valid_utf8,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    substring,
    translate,
    trim,
    try_validate_utf8,
    upper,
    when,
)

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# Matches from the first to the last character that is not Unicode whitespace.
_STRIPPED_TEXT = r"(?Us)\S(?:.*\S)?"

# Strings that spreadsheets and data tools use for missing values in CSV files.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A row is a claim if its uppercased description contains one of these keywords.
CLAIM_KEYWORDS = ("EVENTO", "SINISTRO")

# Matches every spelling that uppercases to a claim keyword, anchored on the N that both contain.
# This check runs on every ledger row and is twice as fast as uppercasing the text first.
_CLAIM_KEYWORD_PATTERN = "[Nn](?:(?<=[Ee][Vv][Ee].)[Tt][Oo]|(?<=[Ssſß][Iiı].)[Iiı](?:[Ssſ][Tt]|[ﬅﬆ])[Rr][Oo])"

_ACCENTED_UPPERCASE = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"
_UNACCENTED_UPPERCASE = "".join(
    unicodedata.normalize("NFD", c)[0] for c in _ACCENTED_UPPERCASE
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    # Fast path: most values start and end with a visible ASCII byte and can skip the regex.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_stripped = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_stripped, text).otherwise(regexp_extract(text, _STRIPPED_TEXT, 0))


def has_value(text: Column) -> Column:
    """Return whether a string is neither null nor a null marker (exact match, no stripping)."""
    return text.isNotNull() & ~text.isin(*_marker_literals())


def null_if_marker(text: Column) -> Column:
    return when(~text.isin(*_marker_literals()), text)


def wording(text: Column) -> Column:
    """Strip and uppercase a string, collapsing each run of whitespace to a single space."""
    whitespace_pattern = r"(?U)\s(?:\s++|(?<! ))"
    return trim(regexp_replace(upper(text), whitespace_pattern, " "))


def to_unaccented_upper(text: Column) -> Column:
    """Uppercase a string and remove both precomposed and combining accents."""
    without_marks = regexp_replace(upper(text), r"\p{M}+", "")
    return translate(without_marks, _ACCENTED_UPPERCASE, _UNACCENTED_UPPERCASE)


def is_claim(description: Column, keywords: Sequence[str] = CLAIM_KEYWORDS) -> Column:
    """Return whether the uppercased description contains a keyword; false for null."""
    if tuple(keywords) == CLAIM_KEYWORDS:
        has_keyword = description.rlike(_CLAIM_KEYWORD_PATTERN)
    else:
        conditions = (
            upper(description).contains(keyword.upper()) for keyword in keywords
        )
        has_keyword = reduce(operator.or_, conditions, lit(False))
    return description.isNotNull() & has_keyword


def trigrams(text: Column) -> Column:
    """Return the distinct trigrams of Unicode code points, without padding."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def detect_encoding(content: Column) -> Column:
    """Return UTF-8 if the content is valid UTF-8, otherwise Latin-1."""
    return when(is_valid_utf8(content.cast("string")), UTF_8).otherwise(LATIN_1)


def decode(content: Column, encoding: Column) -> Column:
    return when(encoding == UTF_8, content.cast("string")).otherwise(
        F.decode(content, LATIN_1)
    )


def repair_mojibake(text: Column) -> Column:
    """Fix UTF-8 decoded as Latin-1 any number of times; return a ``repaired, n_repairs`` struct."""

    def repair_once(state: Column, _: Column) -> Column:
        current = state["repaired"]
        is_latin1 = current.rlike(r"^[\x00-\x7f]*+[\x80-\xff][\x00-\xff]*+\z")
        decoded = when(
            is_latin1, try_validate_utf8(encode(current, LATIN_1).cast("string"))
        )
        next_state = struct(
            decoded.alias("repaired"), (state["n_repairs"] + 1).alias("n_repairs")
        )
        return when(decoded.isNotNull(), next_state).otherwise(state)

    # Each repair at least halves the non-ASCII character count, so this many attempts is enough.
    attempts = sequence(lit(0), log2(length(text) + 1).cast("int"))
    initial_state = struct(text.alias("repaired"), lit(0).alias("n_repairs"))
    return aggregate(attempts, initial_state, repair_once)


@cache
def _marker_literals() -> tuple[Column, ...]:
    """Return the null marker literals, cached because most plans use them for several columns."""
    return tuple(map(lit, NULL_MARKERS))
