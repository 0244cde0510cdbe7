"""Normalization and validation of company keys (registry numbers) and tax IDs (CNPJ)."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    lit,
    ltrim,
    regexp_replace,
    substring,
    transform,
    when,
)

from claimbook.functions.text import has_value, strip

# Standard modulo-11 weights for the CNPJ check digits (positions 13 and 14).
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)

VALID = "valid"


def normalize_company_key(registry_number: Column) -> Column:
    """Strip whitespace and leading zeros from a registry number; ``000`` becomes ``""``."""
    return when(has_value(registry_number), ltrim(strip(registry_number), lit("0")))


def extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def clean_tax_id(tax_id: Column) -> Column:
    """Keep only the digits, without padding. Values with no digits are only stripped."""
    return when(tax_id.rlike("[0-9]"), extract_digits(tax_id)).otherwise(strip(tax_id))


def tax_id_status(digits: Column) -> Column:
    """Classify a cleaned tax ID: missing, bad_format, repeated, bad_check_digit or valid."""
    check_digits_valid = _check_digit_matches(
        digits, FIRST_CHECK_WEIGHTS
    ) & _check_digit_matches(digits, SECOND_CHECK_WEIGHTS)
    return (
        when(digits.isNull(), "missing")
        .when(~digits.rlike(r"^[0-9]{14}\z"), "bad_format")
        .when(digits.rlike(r"^(.)\1{13}"), "repeated")
        .when(check_digits_valid, VALID)
        .otherwise("bad_check_digit")
    )


def _check_digit_matches(digits: Column, weights: Sequence[int]) -> Column:
    """Return whether the digit after the weighted digits equals their modulo-11 check digit."""
    terms = transform(
        lit(list(weights)),
        lambda weight, index: weight * substring(digits, index + 1, 1).cast("int"),
    )
    remainder = aggregate(terms, lit(0), lambda acc, term: acc + term) % 11
    expected = when(remainder < 2, 0).otherwise(11 - remainder)
    return substring(digits, len(weights) + 1, 1).cast("int") == expected
