"""Remove boilerplate lines based on per-site line frequency, using only built-in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    size,
    split,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from skuloom.llm.corpus import join_results, row_key
from skuloom.operators.lookup import Lookup
from skuloom.runtime import materialize_as_parquet

_WHITESPACE_CHARS = " \t\r\f\v\N{NO-BREAK SPACE}"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL for use as ``site``, or null if it has no host."""
    return lower(try_parse_url(url, lit("HOST")))


def _site_name(site: Column | str) -> Column:
    return coalesce(
        (col(site) if isinstance(site, str) else site).cast("string"), lit("")
    )


def _hashed_pages(documents: DataFrame, site: Column) -> DataFrame:
    """Return each page's ``key``, ``site``, hashed ``lines`` (null for blank lines) and line ``sizes`` in bytes."""
    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITESPACE_CHARS))
    )
    pages = documents.filter("text != ''").select(
        row_key(site, "text"), site.alias("site"), trimmed_lines.alias("lines")
    )
    line_hashes = transform("lines", lambda line: when(line != "", xxhash64(line)))
    return materialize_as_parquet(
        pages.withColumns(
            {"lines": line_hashes, "sizes": transform("lines", octet_length)}
        ),
        "line-hashes",
    )


def _explode_lines(pages: DataFrame) -> DataFrame:
    return pages.selectExpr(
        "key", "site", "posexplode(lines) AS (line_no, line)"
    ).filter("line IS NOT NULL")


def _boilerplate_positions(
    pages: DataFrame,
    reference_pages: DataFrame,
    site_counts: Lookup,
    max_ratio: float,
    min_pages: int,
) -> DataFrame:
    """Return ``(key, dropped)``: the positions of each page's lines that are too frequent in ``reference_pages``."""
    line_counts = (
        _explode_lines(reference_pages)
        .groupBy("line", "site")
        .agg(count_distinct("key.digest").alias("n_pages"))
    )
    candidates = site_counts.join_to(
        line_counts.filter(col("n_pages") >= min_pages), ["site"]
    )
    boilerplate = Lookup(
        candidates.filter(col("n_pages") / col("site_pages") > max_ratio),
        frequency="n_pages",
    )
    dropped_lines = boilerplate.join_to(
        _explode_lines(pages), ["line", "site"], "left_semi"
    )
    return dropped_lines.groupBy("key").agg(collect_set("line_no").alias("dropped"))


def _filter_mostly_unique_pages(
    pages: DataFrame, positions: DataFrame, max_shared: float
) -> DataFrame:
    """Return the pages whose fraction of boilerplate bytes is at most ``max_shared``."""
    shared_bytes = expr(
        "coalesce(aggregate(dropped, 0L, (total, line_no) -> total + sizes[line_no]), 0L)"
    )
    total_bytes = expr("aggregate(sizes, 0L, (total, size) -> total + size)")
    return (
        Lookup(positions, frequency="1")
        .join_to(pages, ["key"], "left")
        .filter(shared_bytes <= total_bytes * max_shared)
    )


def drop_boilerplate_lines(
    documents: DataFrame,
    site: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
    max_shared: float = 1.0,
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of a site's pages, preserving all rows and columns.

    A line must also appear on at least ``min_pages`` pages, so small sites keep their content. A line
    exactly at the ratio is kept. Pages with identical text count once per site, so a repeatedly
    crawled page is not mistaken for boilerplate. Each line counts once per page.

    Near-duplicate articles also share lines. To preserve them, set ``max_shared`` below 1: a page with
    more than that fraction of its bytes in frequent lines is then excluded from the line counts.
    Lines that are frequent among the other pages are still removed from it.

    Lines are split on line feeds and trimmed before comparison. Blank lines are kept. Null and empty
    texts do not count as pages and are returned unchanged; an all-boilerplate page becomes empty.
    Rows without a site are treated as a single site. ``n_chars`` is updated if present.

    Only line hashes are counted and shuffled, never the line text.
    """
    site = _site_name(site)
    hashed_pages = _hashed_pages(documents, site)
    site_counts = Lookup(
        hashed_pages.groupBy("site").agg(
            count_distinct("key.digest").alias("site_pages")
        ),
        "site_pages",
    )
    positions = _boilerplate_positions(
        hashed_pages, hashed_pages, site_counts, max_ratio, min_pages
    )
    if max_shared < 1:
        reference_pages = _filter_mostly_unique_pages(
            hashed_pages, positions, max_shared
        )
        positions = _boilerplate_positions(
            hashed_pages, reference_pages, site_counts, max_ratio, min_pages
        )
    pages = join_results(documents, row_key(site, "text"), positions, "left")

    lines = col("lines")
    has_boilerplate = col("dropped").isNotNull()
    retained_positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_positions, lambda line_no: lines[line_no]), "\n"
    )
    pages = pages.withColumn(
        "lines", when(has_boilerplate, split("row.text", "\n"))
    ).withColumn("cleaned", cleaned_text)

    row = col("row").withField("text", coalesce("cleaned", "row.text"))
    if (n_chars_type := dict(documents.dtypes).get("n_chars")) in ("int", "bigint"):
        row = row.withField(
            "n_chars", coalesce(length("cleaned").cast(n_chars_type), "row.n_chars")
        )
    return pages.select(row.alias("row")).select("row.*")
