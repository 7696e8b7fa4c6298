"""Parse package sizes, prices and SKUs from free-text supplier fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rlike,
    translate,
    try_element_at,
    when,
)

from skuloom.functions.text import (
    WHITE_SPACE_CLASS,
    empty_to_null,
    squeezed,
    strip,
    trimmed,
)

# Canonical unit labels (Polish for "pieces" and "unknown") and the mapping of synonyms to canonical units.
PIECE_UNIT = "szt"
UNKNOWN_UNIT = "nieznana"
UNIT_SYNONYMS = {
    "szt.": PIECE_UNIT,
    "reactions": "rxn",
    "test.": PIECE_UNIT,
    "pack": PIECE_UNIT,
    "-": UNKNOWN_UNIT,
}

# Package notations in order of precedence. Order matters because "50-pack" also matches the "unit" pattern.
_NUMBER = "[0-9]+(?:[.,][0-9]+)?"
PACKAGE_PATTERNS = {
    "times": "^[xX][0-9]+$",
    "pack": "^[0-9]+-(?i:pack)$",
    "bare": f"^{_NUMBER}$",
    "unit": f"^{_NUMBER}{WHITE_SPACE_CLASS}*([A-Za-z.-]+)$",
}

# A base SKU followed by one of the suffixes that suppliers append to duplicate entries.
SUFFIXED_SKU_PATTERN = r"^([A-Z]{2}-[0-9]{5})(?:[A-Z]|-1)\z"

_PRICE_PATTERN = "[0-9.,]++"


def package_notation(raw: Column | str) -> Column:
    """Return the name of the matching package notation, or ``blank`` or ``other`` if none matches."""
    text = trimmed(raw)
    notation = when(isnull(text), "blank")
    for name, pattern in PACKAGE_PATTERNS.items():
        notation = notation.when(text.rlike(pattern), name)
    return notation.otherwise("other")


def package_quantity(raw: Column | str) -> Column:
    """Return the package quantity, or null if no notation matches. No unit conversion is applied."""
    text = strip(raw)
    number = translate(regexp_extract(text, _NUMBER, 0), ",", ".")
    return when(
        text.rlike("|".join(PACKAGE_PATTERNS.values())), number.try_cast("double")
    )


def package_unit(raw: Column | str) -> Column:
    """Return the package unit with synonyms normalized, or null if no notation matches."""
    text = strip(raw)
    raw_unit = lower(regexp_extract(text, PACKAGE_PATTERNS["unit"], 1))
    synonyms = create_map(
        *(lit(part) for entry in UNIT_SYNONYMS.items() for part in entry)
    )
    return (
        when(
            text.rlike(f"{PACKAGE_PATTERNS['times']}|{PACKAGE_PATTERNS['pack']}"),
            PIECE_UNIT,
        )
        .when(text.rlike(PACKAGE_PATTERNS["bare"]), UNKNOWN_UNIT)
        .otherwise(
            coalesce(try_element_at(synonyms, raw_unit), empty_to_null(raw_unit))
        )
    )


def _extract_price_number(raw: Column | str) -> Column:
    """Extract the first number in decimal-point form. If it has a comma, dots are thousands separators."""
    number = regexp_extract(raw, _PRICE_PATTERN, 0)
    return when(number.contains(","), translate(number, ",.", ".")).otherwise(number)


def price(raw: Column | str) -> Column:
    """Parse the first number and round it to two decimals. Return null if it is missing or malformed."""
    # Half-up rounding depends only on the third decimal; later digits could change it when cast to double.
    truncated = regexp_replace(_extract_price_number(raw), r"(?<=\.[0-9]{3})[0-9]+", "")
    return F.round(truncated.try_cast("double"), 2)


def price_is_suspect(raw: Column | str) -> Column:
    """Flag values that ``price`` likely misparses due to a thousands separator, e.g. ``2 450`` or ``1.234``."""
    has_trailing_digits = rlike(raw, lit(f"^[^0-9.,]*+{_PRICE_PATTERN}[^0-9]*+[0-9]"))
    return has_trailing_digits | _extract_price_number(raw).rlike(r"\.[0-9]{3}")


def notation_shape(raw: Column | str) -> Column:
    """Normalize the text and mask every number, e.g. `` 2,50 ML`` becomes ``9,9 ml``."""
    return coalesce(regexp_replace(lower(squeezed(raw)), "[0-9]+", "9"), lit(""))


def sku_family(sku: Column | str) -> Column:
    """Return the base SKU, removing the suffix if present. At most 28 SKUs share a base."""
    return regexp_replace(sku, SUFFIXED_SKU_PATTERN, "$1")
