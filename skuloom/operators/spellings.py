"""Category dictionary maintenance: analyze category spellings by the product names they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lower

from skuloom.functions.text import squeezed, trimmed
from skuloom.operators.components import with_components
from skuloom.operators.lookup import Lookup
from skuloom.operators.ordering import top_per_group
from skuloom.operators.standardize import with_category
from skuloom.runtime import materialize

# Require two shared names to link spellings, since a single one may be a supplier error.
MIN_OVERLAP = 2


def _count_spelling_usage(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count rows per product name and spelling, and include the spelling's ``canonical`` category."""
    raw_counts = (
        feed.groupBy("name", "category_raw")
        .count()
        .withColumn("name", squeezed("name"))
    )
    return (
        with_category(raw_counts, aliases)
        .groupBy(
            "name",
            "spelling",
            expr("if(category_status = 'mapped', category, NULL) AS canonical"),
        )
        .agg(expr("sum(count) AS n_rows"))
    )


def variants_by_name(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """List the spellings and canonical categories of each product name, and flag category conflicts."""
    variants = (
        _count_spelling_usage(feed, aliases)
        .groupBy("name")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(if(spelling IS NULL, n_rows, 0)) AS n_blank"),
            expr("sort_array(collect_list(spelling)) AS spellings"),
            expr("sort_array(collect_set(canonical)) AS categories"),
        )
    )
    return variants.filter("name IS NOT NULL").selectExpr(
        "*", "size(categories) > 1 AS conflicting"
    )


def suggest_aliases(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """For each unmapped spelling, suggest the category that shares the most product names with it."""
    usage = materialize(_count_spelling_usage(feed, aliases))
    unmapped = usage.filter("spelling IS NOT NULL AND canonical IS NULL")
    category_lookup = Lookup(
        usage.filter("canonical IS NOT NULL").select("name", "canonical").distinct()
    )
    suggestions = (
        category_lookup.join_to(unmapped.select("name", "spelling"), ["name"])
        .groupBy("spelling", "canonical")
        .count()
        .groupBy("spelling")
        .agg(
            expr("min_by(canonical, struct(-count, canonical)) AS suggested_category"),
            expr("max(count) AS votes"),
        )
    )
    totals = unmapped.groupBy("spelling").agg(
        expr("sum(n_rows) AS n_rows"), expr("count(name) AS n_names")
    )
    return totals.join(suggestions, "spelling", "left").selectExpr(
        "* EXCEPT (votes)", "coalesce(votes, 0L) AS n_votes"
    )


def _find_best_overlaps(usage: DataFrame, spellings: DataFrame) -> DataFrame:
    """Pair each spelling with the one that shares the most names with it, requiring at least ``MIN_OVERLAP``.

    Two lossless pruning steps avoid an all-pairs join on names with many spellings. Spellings with
    identical name sets always tie, so only the first two in sort order are candidate partners. And
    since partners share at least two names, each spelling's most frequent name can be excluded from
    candidate generation, then checked only for the resulting pairs.
    """
    eligible = spellings.filter(f"n_names >= {MIN_OVERLAP}")
    candidates = top_per_group(eligible, ["n_names", "names_digest"], ["spelling"], 2)
    candidate_usage = Lookup(candidates.select("spelling")).join_to(usage, ["spelling"])
    partner_lookup = Lookup(candidate_usage.withColumnRenamed("spelling", "partner"))

    name_counts = Lookup(partner_lookup.table.groupBy("name").count())
    top_names = (
        name_counts.join_to(usage, ["name"])
        .groupBy("spelling")
        .agg(expr("max(struct(count, name)).name AS busiest"))
    )
    probes = Lookup(top_names).join_to(usage, ["spelling"]).filter("name != busiest")
    return (
        partner_lookup.join_to(probes, ["name"])
        .filter("spelling != partner")
        .groupBy("spelling", "partner", "busiest")
        .count()
        .join(
            partner_lookup.table.selectExpr(
                "partner", "name AS busiest", "1 AS shared"
            ),
            ["partner", "busiest"],
            "left",
        )
        .selectExpr("spelling", "partner", "count + coalesce(shared, 0) AS overlap")
        .filter(f"overlap >= {MIN_OVERLAP}")
        .groupBy("spelling")
        .agg(expr("min_by(partner, struct(-overlap, partner)) AS partner"))
    )


def group_spellings(feed: DataFrame) -> DataFrame:
    """Draft a dictionary from the feed alone, as connected components of spellings linked by shared names.

    Each group is labelled with the spelling that has the most distinct names.
    """
    normalized = feed.select(
        lower(trimmed("category_raw")).alias("spelling"), squeezed("name").alias("name")
    )
    usage = materialize(normalized.distinct()).dropna()
    digest_sql = (
        "struct(bit_xor(xxhash64(name)), bit_xor(xxhash64(1, name))) AS names_digest"
    )
    spellings = materialize(
        usage.groupBy("spelling").agg(expr("count(*) AS n_names"), expr(digest_sql))
    )
    nodes = spellings.selectExpr(
        "spelling", "n_names", "struct(-n_names AS rarity, spelling) AS node"
    )
    # Use a Lookup because the join key can be skewed: many spellings may share one partner.
    partner_lookup = Lookup(
        nodes.selectExpr("spelling AS partner", "node AS partner_node")
    )
    best_matches = materialize(
        _find_best_overlaps(usage, spellings).join(nodes, "spelling")
    )
    edges = partner_lookup.join_to(best_matches, ["partner"]).select(
        "node", "partner_node"
    )
    return with_components(nodes, edges).selectExpr(
        "spelling",
        "n_names",
        "root.spelling AS group_label",
        "component_size AS group_size",
    )
