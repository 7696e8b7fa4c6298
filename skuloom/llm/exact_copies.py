"""Exact duplicate detection with radix tries over range-partitioned texts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from skuloom.llm.corpus import DOC_ID
from skuloom.llm.kernels import text_tries
from skuloom.runtime import materialize_with_metrics, get_task_count

RANGE_BYTES = 64 << 20

# These cap the sample collected to the driver at 512 Ki keys of 64 bytes, and the range boundaries at 2 MiB.
_MAX_RANGES = 1 << 15
_SAMPLES_PER_RANGE = 16
_PREFIX_BYTES = 56

_TEXT = "CAST(coalesce(text, '') AS binary)"
_DIGEST = f"xxhash64({_TEXT})"
# Texts sort by prefix. Appending the digest avoids skew when many texts share the entire prefix.
_KEY = f"concat(substring({_TEXT}, 1, {_PREFIX_BYTES}), unhex(lpad(hex({_DIGEST}), 16, '0'))) AS key"


def compute_range_boundaries(
    documents: DataFrame, range_bytes: int = RANGE_BYTES
) -> list[bytes]:
    """Return ascending key prefixes that partition the distinct texts into ranges of similar byte size.

    Each boundary is the shortest prefix that separates two adjacent sampled keys: a byte or two where texts
    start differently, and more where many share a prefix. Boundaries only affect load balancing.
    """
    # Rehash the digest so that sampling is independent of the key's sort order.
    uniform_sql = f"shiftrightunsigned(xxhash64({_DIGEST}), 11) / {2.0**53}D AS draw"
    keys, metrics = materialize_with_metrics(
        documents.selectExpr(
            _KEY, uniform_sql, f"octet_length({_TEXT}) + 128L AS weight"
        ),
        weight="coalesce(sum(weight), 1L)",
    )
    n_ranges = min(
        max(
            math.ceil(metrics["weight"] / range_bytes),
            get_task_count(documents.sparkSession),
        ),
        _MAX_RANGES,
    )
    n_samples = max(n_ranges * _SAMPLES_PER_RANGE, 4096)
    sampled_keys = keys.filter(
        col("draw") < col("weight") * (n_samples / metrics["weight"])
    ).distinct()
    sample = sorted(
        sampled_keys.orderBy(expr("draw / weight"), "key")
        .limit(n_samples)
        .toArrow()["key"]
        .to_pylist()
    )
    split_indices = sorted(
        {len(sample) * range_id // n_ranges for range_id in range(1, n_ranges)} - {0}
    )
    return [
        sample[i][: text_tries.common_prefix_length(sample[i - 1], sample[i]) + 1]
        for i in split_indices
    ]


def flag_exact_duplicates(
    documents: DataFrame,
    passthrough: Column | None = None,
    range_bytes: int = RANGE_BYTES,
    trie_bytes: int = text_tries.TRIE_BYTES,
) -> DataFrame:
    """Return ``(doc_id, carried, is_duplicate)`` per row, flagging texts that also occur under a smaller id.

    ``passthrough`` is any expression over the documents. It is returned as ``carried``, which avoids joining
    the flags back. Null and empty texts are equal. Rows with the same id are not duplicates of each other,
    and a row with a null id is never flagged and never causes another row to be.

    Full texts are compared, never just their hashes. Each task first deduplicates its own rows,
    so a text is shuffled at most once per ``trie_bytes`` of input, however often it occurs. A trie
    exceeds that limit by at most one text, and neither size parameter affects the result.
    """
    boundaries = compute_range_boundaries(documents, range_bytes)
    passthrough = (lit(True) if passthrough is None else passthrough).alias("carried")
    keyed = documents.select(
        expr(DOC_ID), passthrough, expr(_KEY), expr(f"{_TEXT} AS text")
    )
    output_schema = keyed.select(
        "doc_id", "carried", lit(True).alias("is_duplicate")
    ).schema
    shuffle_schema = StructType(
        [
            *output_schema,
            *StructType.fromDDL("range int, key binary, n_bytes bigint, text binary"),
        ]
    )
    return (
        keyed.mapInArrow(
            lambda batches: text_tries.flag_local_duplicates(
                batches, boundaries, trie_bytes
            ),
            shuffle_schema,
        )
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("key", "doc_id")
        .mapInArrow(
            lambda batches: text_tries.resolve_duplicates(batches, trie_bytes),
            output_schema,
        )
    )
