"""Parse HTTP request targets such as ``/search?q=low+beaker&top=5``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
)


def form_decode(text: Column | str) -> Column:
    """Decode ``+`` and ``%XX``. Malformed escapes are preserved, and invalid UTF-8 becomes U+FFFD."""
    well_formed = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # The JVM replaces an encoded surrogate with a single U+FFFD; Unicode recommends one per byte.
    return url_decode(regexp_replace(well_formed, "(?i)%ED(?=%[AB])", "%FF"))


def target_path(target: Column | str) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return regexp_extract(target, "^[^?#]*", 0)


def target_parameters(target: Column | str) -> Column:
    """Parse the query string into ordered, decoded ``(name, value)`` pairs, skipping those with no value."""
    query_string = regexp_extract(target, r"^[^?#]*+\?([^#]*)", 1)
    pairs = regexp_extract_all(query_string, lit("(?<![^&])[^&=]*+=[^&]+"), 0)
    return transform(
        pairs,
        lambda pair: struct(
            form_decode(substring_index(pair, "=", 1)).alias("name"),
            form_decode(get(split(pair, "=", 2), 1)).alias("value"),
        ),
    )


def first_parameter(parameters: Column | str, name: str) -> Column:
    """Return the first value of the query parameter ``name``, or null if it is absent."""
    return get(F.filter(parameters, lambda parameter: parameter["name"] == name), 0)[
        "value"
    ]
