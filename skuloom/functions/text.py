"""Whitespace normalization, accent folding and tokenization."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    translate,
)

# Every character with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}"

# Delimiter between the fields of a product's search text.
FIELD_SEPARATOR = " | "

_WORD_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_-]*(?<!-)"
_KEYWORD_PATTERN = r"[\p{L}\p{N}]+"


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are unchanged."""
    return nullif(text, lit(""))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def trimmed(text: Column | str) -> Column:
    """Strip the text, returning null if the result is empty."""
    return empty_to_null(strip(text))


def squeezed(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return regexp_replace(trimmed(text), f"{WHITE_SPACE_CLASS}+", " ")


def join_fields(*fields: Column | str) -> Column:
    """Concatenate fields into one search text, skipping null and empty values."""
    return concat_ws(FIELD_SEPARATOR, *map(empty_to_null, fields))


def words(text: Column | str) -> Column:
    """Return lowercase tokens for similarity scoring, preserving accents, underscores and inner hyphens."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def with_bigrams(tokens: Column | str) -> Column:
    """Append space-joined bigrams to the token array."""
    bigrams = regexp_extract_all(
        array_join(tokens, " "), lit("(?<![^ ])(?=([^ ]++ [^ ]++))[^ ]++"), 1
    )
    return concat(tokens, bigrams)


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build ``translate`` arguments that map accented Latin letters to base letters and drop combining marks."""
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0xC0, 0x1F00))
        if letter.islower()
        and unicodedata.name(letter, "").startswith("LATIN")
        and not unicodedata.is_normalized("NFD", letter)
    }
    combining_marks = map(chr, range(0x300, 0x370))
    return "".join([*base_letters, *combining_marks]), "".join(base_letters.values())


def keywords(text: Column | str) -> Column:
    """Return lowercase, accent-folded tokens for the full-text index. Hyphens and underscores are delimiters."""
    return regexp_extract_all(
        translate(lower(text), *_build_accent_table()), lit(_KEYWORD_PATTERN), 0
    )
