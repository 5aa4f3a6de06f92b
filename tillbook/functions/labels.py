"""Standardization of category, sales channel, city and payment method labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import (
    capitalize,
    strip_and_lower,
    look_up,
    strip,
    title_case,
)

UNKNOWN_CATEGORY = "Unknown"
SUCCESSFUL = "successful"

# Maps lowercase aliases to canonical category names.
CATEGORY_ALIASES = {
    "elec": "Electronics",
    "electronics": "Electronics",
    "cloth": "Clothing",
    "clothing": "Clothing",
    "furn": "Furniture",
    "furniture": "Furniture",
    "home": "Home Appliances",
    "home appliances": "Home Appliances",
}
CATEGORIES = tuple(dict.fromkeys(CATEGORY_ALIASES.values()))

# Payment methods whose canonical spelling is not title case.
PAYMENT_METHOD_ALIASES = {"Upi": "UPI", "Netbanking": "NetBanking"}


def standardize_category(
    text: Column, aliases: Mapping[str, str] = CATEGORY_ALIASES
) -> Column:
    """Map an alias to its canonical category, defaulting to ``Unknown``. Never returns null."""
    return F.coalesce(look_up(strip_and_lower(text), aliases), F.lit(UNKNOWN_CATEGORY))


def usual_payment_spelling(method: Column) -> Column:
    """Canonicalize a title-cased payment method by exact match: ``Upi`` becomes ``UPI``; ``Upi Lite`` is unchanged."""
    return F.coalesce(look_up(method, PAYMENT_METHOD_ALIASES), method)


# Ordered standardization steps for each free-text label column. Misspellings are not corrected.
LABEL_STEPS = {
    "purchase_location": (strip, capitalize),
    "city": (strip, title_case),
    "payment_method": (strip, title_case, usual_payment_spelling),
}


def is_successful(status: Column) -> Column:
    """Check whether a payment succeeded. Case-insensitive, does not trim whitespace, and returns false for null."""
    return F.lower(status).eqNullSafe(SUCCESSFUL)
