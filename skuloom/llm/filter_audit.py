"""Audit how document filters overlap and what each one removes under every filter order."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    when,
)

from skuloom.llm.exact_copies import flag_exact_duplicates

# Seven filters have 5,040 permutations, which produces 35,280 rows per part.
MAX_FILTERS = 7


def basic_filters() -> dict[str, Column]:
    """Return four common quality heuristics, each true when ``text`` fails it. Null is treated as empty.

    A: under 50 words. B: under 65% of the words are distinct. C: over 5% of the code points are A to Z.
    D: contains any of ``#$%&*|``. Words are split on ASCII whitespace and are case-sensitive.
    """
    text = coalesce("text", lit(""))
    words = regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)
    n_words = size(words).cast("bigint")
    n_distinct = size(array_distinct(words)).cast("bigint")
    return {
        "A": n_words < 50,
        "B": 100 * n_distinct < 65 * n_words,
        "C": 100 * regexp_count(text, lit("[A-Z]")).cast("bigint")
        > 5 * length(text).cast("bigint"),
        "D": text.rlike("[#$%&*|]"),
    }


def compute_failure_masks(
    documents: DataFrame, filters: Mapping[str, Column], part: Column | str = "source"
) -> DataFrame:
    """Return ``(doc_id, part, mask)`` per row, with a bit set for each failed filter, lowest bit first.

    The next higher bit flags a text that also occurs under a smaller id, in any part, filtered out or not.
    A row passes a filter that evaluates to null, and a null part becomes the empty string.
    """
    bits = [
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(filters.values())
    ]
    part_name = coalesce(
        (col(part) if isinstance(part, str) else part).cast("string"), lit("")
    )
    flagged = flag_exact_duplicates(
        documents, struct(part_name.alias("part"), sum(bits, lit(0)).alias("mask"))
    )
    return flagged.selectExpr(
        "doc_id",
        "carried.part",
        f"carried.mask + if(is_duplicate, {1 << len(bits)}, 0) AS mask",
    )


def count_masks(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate to ``(part, mask, n, n_good, n_toxic)``. A document is good, or toxic, if any of its labels says so."""
    doc_labels = labels.groupBy("doc_id").agg(
        expr("bool_or(quality = 1) AS good"), expr("bool_or(toxic = 1) AS toxic")
    )
    return (
        masks.join(doc_labels, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(good) AS n_good"),
            expr("count_if(toxic) AS n_toxic"),
        )
    )


def evaluate_filter_orders(mask_counts: DataFrame, filter_letters: str) -> DataFrame:
    """Compute the audit rows from the output of ``count_masks``, without rescanning the documents.

    ``filter_letters`` names the filter for each mask bit, lowest bit first.
    """

    def sum_if_sql(value: str, condition: str) -> str:
        return (
            f"aggregate(masks, 0L, (total, it) -> total + if({condition}, {value}, 0L))"
        )

    def filter_bit_sql(step: str) -> str:
        return f"shiftleft(1, instr('{filter_letters}', substring(filter_order, {step}, 1)) - 1)"

    fails_current = "(it.mask & own) != 0"
    passed_earlier = "(it.mask & earlier) = 0"
    filter_orders = " ".join(map("".join, permutations(filter_letters)))
    return (
        mask_counts.groupBy("part")
        .agg(expr("collect_list(struct(mask, n, n_good, n_toxic)) AS masks"))
        .selectExpr("*", f"explode(split('{filter_orders}', ' ')) AS filter_order")
        .selectExpr("*", f"explode(sequence(1, {len(filter_letters)})) AS step")
        .selectExpr("*", f"{filter_bit_sql('step')} AS own")
        .selectExpr(
            "*",
            f"aggregate(sequence(1, step), -own, (bits, at) -> bits + {filter_bit_sql('at')}) AS earlier",
        )
        .selectExpr(
            "part",
            "filter_order",
            "step",
            f"{sum_if_sql('it.n', f'{passed_earlier} AND NOT {fails_current}')} AS kept",
            f"{sum_if_sql('it.n', f'{passed_earlier} AND {fails_current}')} AS removed",
            f"{sum_if_sql('it.n', f'NOT {passed_earlier} AND {fails_current}')} AS redundant",
            f"{sum_if_sql('it.n', 'it.mask = own')} AS unique_fails",
            f"{sum_if_sql('it.n_good', f'{passed_earlier} AND {fails_current}')} AS good_lost",
            f"{sum_if_sql('it.n_toxic', f'{passed_earlier} AND {fails_current}')} AS toxic_lost",
            # Among the filters that a document fails, each runs first in the same number of permutations.
            f"{sum_if_sql(f'it.n * ({math.factorial(len(filter_letters))} DIV bit_count(it.mask))', fails_current)} AS shapley",
        )
    )


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column],
    duplicate_letter: str = "E",
    part: Column | str = "source",
) -> DataFrame:
    """Return one row per part, filter order and step, including rows with zero counts.

    ``filters`` maps letters to failure conditions. ``duplicate_letter`` names an additional filter
    that rejects the duplicates found by ``flag_exact_duplicates``. All metrics count documents:

    - ``kept`` after the step, and ``removed`` by it; ``good_lost`` and ``toxic_lost`` count removals by label;
    - ``redundant``: fail the step's filter, but were removed by an earlier step;
    - ``unique_fails``: fail only that filter;
    - ``shapley``: removed by that filter, summed over all orders.

    Every row is counted, including duplicates, and duplicate labels do not inflate the counts. Null texts
    and null parts are treated as empty strings, and an empty input produces no rows.
    """
    names = [*filters, duplicate_letter]
    if (
        len(set(names)) < len(names)
        or len(names) > MAX_FILTERS
        or not all(len(n) == 1 and n.isalpha() for n in names)
    ):
        raise ValueError(
            f"Name at most {MAX_FILTERS} filters, each by a letter of its own: {names}"
        )
    return evaluate_filter_orders(
        count_masks(compute_failure_masks(documents, filters, part), labels),
        "".join(names),
    )
