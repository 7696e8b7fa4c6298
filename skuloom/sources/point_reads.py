"""Point lookups on sorted Parquet files using predicate pushdown."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, is_valid_utf8, octet_length, when

# Scans skip row groups using min/max statistics and Bloom filters, then pages using min/max statistics.
ROW_GROUP_ROWS = 1 << 16
PAGE_ROWS = 256

# Limits on the number and individual size of keys collected to the driver for a pushdown filter.
MAX_PUSHED_KEYS = 2048
_MAX_KEY_BYTES = 1024

# Parquet checks up to this many IN values individually; longer lists are checked only by their min/max range.
_MAX_VALUES_PER_PREDICATE = 10


def point_read_options(key: str) -> dict[str, str]:
    """Return Parquet writer options for data that is sorted and looked up by ``key``."""
    return {
        "parquet.block.row.count.limit": str(ROW_GROUP_ROWS),
        "parquet.page.row.count.limit": str(PAGE_ROWS),
        f"parquet.bloom.filter.enabled#{key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(2 * ROW_GROUP_ROWS),
    }


def build_in_predicate(column: str, values: Collection[str | int]) -> str:
    """Build ``column IN (values)`` as an OR of short IN lists, so Parquet can skip data between the values."""
    literals = [
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else str(value)
        for value in values
    ]

    def build_or_tree(subset: list[str]) -> str:
        if len(subset) <= _MAX_VALUES_PER_PREDICATE:
            return f"{column} IN ({', '.join(subset)})"
        return f"({build_or_tree(subset[: len(subset) // 2])} OR {build_or_tree(subset[len(subset) // 2 :])})"

    return build_or_tree(sorted(literals)) if literals else "false"


def collect_pushdown_keys(keys: DataFrame) -> list | None:
    """Collect the distinct non-null values of the single-column DataFrame ``keys``.

    Returns None if there are too many, or if any value is too long or is not valid UTF-8.
    """
    key = col(keys.columns[0])
    key_string = key.cast("string")
    pushable_key = when(
        (octet_length(key_string) <= _MAX_KEY_BYTES) & is_valid_utf8(key_string), key
    )
    rows = (
        keys.filter(key.isNotNull())
        .select(pushable_key)
        .distinct()
        .limit(MAX_PUSHED_KEYS + 1)
        .collect()
    )
    values = [value for (value,) in rows]
    return None if None in values or len(values) > MAX_PUSHED_KEYS else values


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the stored rows matching ``keys``, whose only column is named like the table's key.

    A small key set is pushed down to the scan. A large one would read most of the table anyway, so the
    table is returned unchanged and the caller's join does the filtering.
    """
    values = collect_pushdown_keys(keys)
    return (
        table
        if values is None
        else table.filter(build_in_predicate(keys.columns[0], values))
    )
