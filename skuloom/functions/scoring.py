"""Column expressions for filtering, scoring and explaining search results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    format_string,
    greatest,
    lit,
    lower,
    lpad,
    rint,
    when,
)

from skuloom.functions.text import strip

# An exact SKU match scores 1. Text similarity is weighted to stay below that, counts as a semantic
# match above the threshold, and is compared at four decimal places. Searches return ten results by default.
SEMANTIC_WEIGHT = 0.85
SEMANTIC_THRESHOLD = 0.05
SCORE_DECIMALS = 4
DEFAULT_TOP_K = 10

# Cosine similarities that differ by more than this never round to the same score.
COSINE_STEP = 10.0**-SCORE_DECIMALS / SEMANTIC_WEIGHT

# Facet key for a query with no filters.
UNFILTERED_FACET = "0:"

_MANUFACTURER_KEY = "lower(coalesce(manufacturer, ''))"
_CATEGORY_KEY = "lower(coalesce(category, ''))"


def _facet_key_sql(manufacturer: str, category: str) -> str:
    # The length prefix keeps the composite key unambiguous, whatever characters its parts contain.
    return f"concat(CAST(length({manufacturer}) AS string), ':', {manufacturer}, {category})"


def query_facet() -> Column:
    """Build a join key from a query's ``manufacturer`` and ``category`` filters. Empty filters are ignored."""
    return expr(_facet_key_sql(_MANUFACTURER_KEY, _CATEGORY_KEY))


def product_facets() -> Column:
    """Return the join keys for all filter combinations that a product matches (at most four).

    This turns filtering into an equi-join between ``query_facet`` and these keys.
    """
    facets = [
        _facet_key_sql(mfr, category)
        for mfr in ("''", _MANUFACTURER_KEY)
        for category in ("''", _CATEGORY_KEY)
    ]
    return expr(f"array_distinct(array({', '.join(facets)}))")


def normalize_query(query: Column | str) -> Column:
    """Strip and lowercase a query for comparison with lowercased SKUs. Null becomes an empty string."""
    return lower(strip(coalesce(query, lit(""))))


def _is_safe_to_round(scaled_value: Column, limit: int) -> Column:
    """Check that a value is in ``[0, limit]`` and far enough from a tie for binary and decimal rounding to agree.

    Decimal rounding converts the value to a string and is much slower, so it is only used as a fallback.
    """
    return scaled_value.between(0, limit) & (
        F.abs(scaled_value - rint(scaled_value)) < 0.499
    )


def hybrid_score(is_exact: Column, cosine: Column) -> Column:
    """Return 1 for an exact SKU match, otherwise the weighted cosine similarity clamped at zero."""
    similarity = greatest(cosine, lit(0.0)) * SEMANTIC_WEIGHT
    scale = 10**SCORE_DECIMALS
    return (
        when(is_exact, 1.0)
        .when(
            _is_safe_to_round(similarity * scale, scale),
            F.abs(rint(similarity * scale)) / scale,
        )
        .otherwise(F.round(similarity, SCORE_DECIMALS))
    )


def reason_code(is_exact: Column, cosine: Column) -> Column:
    """Classify a match as ``exact_sku``, ``semantic`` or ``weak``."""
    return (
        when(is_exact, "exact_sku")
        .when(cosine > SEMANTIC_THRESHOLD, "semantic")
        .otherwise("weak")
    )


def reason_sentence(code: Column, sku: Column, cosine: Column) -> Column:
    """Format the reason code as a human-readable explanation."""
    digits = concat(
        lit("0."), lpad(rint(cosine * 1000).cast("int").cast("string"), 3, "0")
    )
    use_fast_path = (cosine > 0) & _is_safe_to_round(cosine * 1000, 999)
    cosine_text = when(use_fast_path, digits).otherwise(format_string("%.3f", cosine))
    semantic_message = concat(
        lit("The query resembles the product's text (cosine "), cosine_text, lit(").")
    )
    return (
        when(
            code == "exact_sku",
            format_string("The query is the catalog number '%s'.", sku),
        )
        .when(code == "semantic", semantic_message)
        .otherwise("The query has little in common with the product's text.")
    )
