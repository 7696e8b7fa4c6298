"""Token counts per field or section, consistent with the model's tokenization.

Encoding sections separately produces different tokens than encoding the whole document, so the
counts would not add up. Instead, each document is encoded once and its token character offsets are
matched against its section spans. A document and its sections share a row, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    length,
    lit,
    make_valid_utf8,
    struct,
)

from skuloom.llm.corpus import DOC_ID
from skuloom.llm.kernels.sections import ALLOCATION_RULES, count_by_section
from skuloom.llm.tokenizer import TokenizerFile

# Both patterns cover the text without gaps: each section includes its trailing whitespace.
PARAGRAPHS = re.compile(r"(?P<paragraph>[^\n]+\n*|\n+)")
SENTENCES = re.compile(
    r"(?P<sentence>[^.!?\n]*+[.!?]+\s*)|(?P<fragment>[^.!?\n]++\s*|\s+)"
)

_COUNTS_SCHEMA = """
    doc_id bigint, section_no int, section string, start bigint, end bigint,
    n_tokens bigint, n_crossing bigint, doc_tokens bigint"""


def attribute_tokens(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    sections: re.Pattern | Column = PARAGRAPHS,
    rule: str = "largest",
) -> DataFrame:
    """Return ``(doc_id, section_no, section, start, end, n_tokens, n_crossing, doc_tokens)`` per section.

    ``sections`` is an array of ``(name, start, end)`` in code points, or a regex whose matches are
    the sections, named after the matching group. Sections are numbered from 0 in input order.

    A token that overlaps several sections is assigned to one by ``rule``: ``largest`` picks the
    largest character overlap, with ties going to the earlier section; ``first`` and ``last`` pick by
    position. ``n_crossing`` counts the tokens only partly inside the section, regardless of assignment.

    Tokens outside all sections are counted in an extra row with a null ``section_no``, so that a
    document's ``n_tokens`` sum to its ``doc_tokens``. A document without sections, such as a null
    or empty text, has only that row. Spans are clipped to the text, a null start or end defaults to
    the text boundary, and characters in overlapping sections belong to the one that starts first.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {ALLOCATION_RULES}.")
    columns = [expr(DOC_ID), make_valid_utf8("text").alias("text")]
    pattern = sections
    if isinstance(sections, Column):
        columns.append(
            sections.cast(
                "array<struct<name: string, start: bigint, end: bigint>>"
            ).alias("sections")
        )
        pattern = None
    count = partial(
        count_by_section,
        encoder=tokenizer.broadcast(documents.sparkSession),
        pattern=pattern,
        rule=rule,
    )
    return documents.select(columns).mapInArrow(count, _COUNTS_SCHEMA)


def attribute_to_fields(
    records: DataFrame,
    tokenizer: TokenizerFile,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "largest",
) -> DataFrame:
    """Concatenate the given columns and run ``attribute_tokens`` with one section per column.

    Null fields are treated as empty. Separators and separator-only tokens belong to no field.
    """
    values = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    spans, start = [], lit(0)
    for field, value in zip(fields, values):
        spans.append(
            struct(
                lit(field).alias("name"),
                start.alias("start"),
                (start + length(value)).alias("end"),
            )
        )
        start += length(value) + len(separator)
    documents = records.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(*spans).alias("spans"),
    )
    return attribute_tokens(documents, tokenizer, col("spans"), rule)
