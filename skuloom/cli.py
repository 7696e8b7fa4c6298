"""Command-line interface for the batch jobs. See ``python -m skuloom --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from skuloom.functions.scoring import DEFAULT_TOP_K
from skuloom.operators.query_insights import list_facets, look_up_skus
from skuloom.operators.sentence_model import SentenceModel
from skuloom.plans import search as searches
from skuloom.plans import tables
from skuloom.plans.current import CatalogSnapshot
from skuloom.plans.harvest import harvest_crawl, harvest_into_catalog, preview_crawl
from skuloom.plans.ingest import ingest
from skuloom.plans.normalize import (
    feed_from_folder,
    normalize_feed,
    upsert_into_catalog,
)
from skuloom.plans.reconcile import reconcile_current_catalog
from skuloom.session import build_session
from skuloom.sources.aliases import build_alias_table
from skuloom.sources.pages import read_site_folder
from skuloom.sources.warehouse import Warehouse


def _read_feed_and_aliases(
    options: argparse.Namespace, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    spark = warehouse.spark
    feed_df = (
        spark.read.parquet(options.feed)
        if options.feed
        else feed_from_folder(options.feed_folder, warehouse)
    )
    return feed_df, (
        spark.read.parquet(options.aliases)
        if options.aliases
        else build_alias_table(spark)
    )


def _read_pages(options: argparse.Namespace, warehouse: Warehouse) -> DataFrame:
    if options.pages:
        return warehouse.spark.read.parquet(options.pages)
    return read_site_folder(warehouse.spark, *options.site)


def _show_tables(warehouse: Warehouse, *table_names: str) -> None:
    for name in table_names:
        if warehouse.has_published(name):
            warehouse.read(name, warehouse.run_id).show(truncate=False)
        else:
            print(f"No new {name}: the catalog already holds this input.")


def _normalize(options: argparse.Namespace, warehouse: Warehouse) -> None:
    normalize_feed(*_read_feed_and_aliases(options, warehouse), warehouse)
    _show_tables(warehouse, tables.FEED_COUNTS)


def _upsert(options: argparse.Namespace, warehouse: Warehouse) -> None:
    upsert_into_catalog(*_read_feed_and_aliases(options, warehouse), warehouse).groupBy(
        "action"
    ).count().show()


def _harvest(options: argparse.Namespace, warehouse: Warehouse) -> None:
    harvest_fn = harvest_crawl if options.site else harvest_into_catalog
    harvest_fn(_read_pages(options, warehouse), warehouse, use_folds=options.use_folds)
    _show_tables(
        warehouse,
        *([tables.CRAWL_COUNTS] if options.site else []),
        tables.HARVEST_COUNTS,
    )


def _preview(options: argparse.Namespace, warehouse: Warehouse) -> None:
    pages_df = read_site_folder(warehouse.spark, *options.site)
    report_df = warehouse.publish(
        tables.CRAWL_PREVIEW,
        preview_crawl(pages_df, warehouse, use_folds=options.use_folds),
    )
    sum_exprs = (
        F.sum(column).alias(column)
        for column in report_df.columns
        if column.startswith("n_")
    )
    report_df.groupBy("status").agg(
        count("*").alias("n_addresses"), *sum_exprs
    ).orderBy("status").show()


def _reconcile(options: argparse.Namespace, warehouse: Warehouse) -> None:
    reconcile_current_catalog(warehouse)
    if warehouse.has_published(tables.RECONCILE_LOG):
        warehouse.read(tables.RECONCILE_LOG).groupBy("event").count().show()
    else:
        print("The catalog has not changed since it was last reconciled.")


def _ingest(options: argparse.Namespace, warehouse: Warehouse) -> None:
    pages_df = _read_pages(options, warehouse)
    ingest(
        *_read_feed_and_aliases(options, warehouse),
        pages_df,
        warehouse,
        bool(options.site),
        options.use_folds,
    )
    _show_tables(warehouse, tables.FEED_COUNTS, tables.HARVEST_COUNTS)


def _build_search(options: argparse.Namespace, warehouse: Warehouse) -> searches.Search:
    if options.by_terms:
        return searches.TermSearch.current(warehouse)
    if options.by_keywords:
        return searches.KeywordSearch.current(warehouse)
    if options.by_phrase:
        return searches.KeywordSearch.current(warehouse).for_phrases()
    if options.by_prefixes:
        return searches.PrefixSearch.current(warehouse)
    model = options.sentence_model and SentenceModel.from_folder(
        warehouse.spark, options.sentence_model
    )
    return searches.CatalogSearch.current(warehouse, model).approximate(options.probes)


def _search(options: argparse.Namespace, warehouse: Warehouse) -> None:
    spark = warehouse.spark
    search = _build_search(options, warehouse)
    if options.queries:
        results_df = searches.answer_queries(
            search, spark.read.parquet(options.queries), warehouse
        )
        warehouse.publish(tables.SEARCH_RESULTS, results_df)
    elif options.requests:
        searches.answer_requests(
            search, spark.read.parquet(options.requests), warehouse
        )
    else:
        results_df = search.search_one(
            options.query, options.manufacturer, options.category, options.top
        )
        results_df.show(options.top, truncate=False, vertical=True)


def _explain(options: argparse.Namespace, warehouse: Warehouse) -> None:
    query_df = searches.one_query(
        warehouse.spark,
        options.query,
        options.manufacturer,
        options.category,
        options.top,
    )
    search = searches.CatalogSearch.current(warehouse)
    if options.sku:
        product_df = search.catalog.filter(search.catalog["sku"] == options.sku)
        replace(search, catalog=product_df).every_score(query_df).drop("query_id").show(
            truncate=False, vertical=True
        )
    else:
        contributions_df = (
            search.attribute(query_df)
            .drop("query_id")
            .orderBy(["rank", "contribution"], ascending=[True, False])
        )
        contributions_df.show(contributions_df.count(), truncate=False)


def _lookup(options: argparse.Namespace, warehouse: Warehouse) -> None:
    query_df = searches.one_query(
        warehouse.spark,
        options.sku,
        options.manufacturer,
        options.category,
        options.top,
    )
    directory = searches.directory_of(CatalogSnapshot(warehouse))
    results_df = (
        look_up_skus(directory, query_df)
        if options.sku
        else list_facets(directory, query_df).orderBy("rank")
    )
    results_df.drop("query_id").show(options.top, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common, feed, pages, filters = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    common.add_argument(
        "--warehouse", required=True, help="the folder of the published tables"
    )
    common.add_argument(
        "--run-id", help="repeat the id of a stopped ingest to resume it"
    )

    source = feed.add_mutually_exclusive_group(required=True)
    source.add_argument("--feed", help="a Parquet table of feed rows")
    source.add_argument("--feed-folder", help="a folder of CSV price lists")
    feed.add_argument(
        "--aliases",
        help="a Parquet table of category spellings (default: the built-in ones)",
    )

    source = pages.add_mutually_exclusive_group(required=True)
    source.add_argument("--pages", help="a Parquet table of pages")
    site_kwargs = {
        "nargs": 3,
        "metavar": ("FOLDER", "MANUFACTURER", "SKU_PREFIX"),
        "help": "saved HTML files",
    }
    use_folds_kwargs = {
        "action": "store_true",
        "help": "send cards with a reconciled number to its product",
    }
    source.add_argument("--site", **site_kwargs)
    pages.add_argument("--use-folds", **use_folds_kwargs)

    filters.add_argument("--manufacturer")
    filters.add_argument("--category")
    filters.add_argument("--top", type=int, default=DEFAULT_TOP_K)

    parser = argparse.ArgumentParser(prog="skuloom")
    jobs = parser.add_subparsers(required=True, metavar="JOB")
    jobs.add_parser(
        "normalize", parents=[common, feed], help="build the catalog anew"
    ).set_defaults(job=_normalize)
    jobs.add_parser(
        "upsert", parents=[common, feed], help="merge a feed into it"
    ).set_defaults(job=_upsert)
    jobs.add_parser(
        "harvest", parents=[common, pages], help="enrich it from pages"
    ).set_defaults(job=_harvest)
    jobs.add_parser(
        "ingest", parents=[common, feed, pages], help="normalize, then harvest"
    ).set_defaults(job=_ingest)
    jobs.add_parser(
        "reconcile", parents=[common], help="fold in mistyped page products"
    ).set_defaults(job=_reconcile)

    preview = jobs.add_parser(
        "preview", parents=[common], help="report what harvesting a site would change"
    )
    preview.set_defaults(job=_preview)
    preview.add_argument("--site", required=True, **site_kwargs)
    preview.add_argument("--use-folds", **use_folds_kwargs)

    lookup = jobs.add_parser(
        "lookup",
        parents=[common, filters],
        help="find products by number or by filters",
    )
    lookup.set_defaults(job=_lookup)
    lookup.add_argument(
        "sku",
        nargs="?",
        help="a catalog number in any case (default: list what passes the filters)",
    )

    explain = jobs.add_parser(
        "explain",
        parents=[common, filters],
        help="show which words brought up each result",
    )
    explain.set_defaults(job=_explain)
    explain.add_argument("query", help="words or a catalog number")
    explain.add_argument(
        "--sku",
        help="show instead how this product scores, and whether it passes the filters",
    )

    search = jobs.add_parser(
        "search", parents=[common, filters], help="search the catalog in use"
    )
    search.set_defaults(job=_search)
    source = search.add_mutually_exclusive_group(required=True)
    source.add_argument("query", nargs="?", help="words or a catalog number")
    source.add_argument("--queries", help="a Parquet table of queries")
    source.add_argument("--requests", help="a Parquet table of raw requests")
    method = search.add_mutually_exclusive_group()
    method.add_argument(
        "--by-terms",
        action="store_true",
        help="rank by shared words instead of latent meaning",
    )
    method.add_argument(
        "--by-keywords",
        action="store_true",
        help="find the products that hold all the words",
    )
    method.add_argument(
        "--by-phrase",
        action="store_true",
        help="find the products that hold them in a row",
    )
    method.add_argument(
        "--by-prefixes",
        action="store_true",
        help="let each word also match the words it begins",
    )
    method.add_argument(
        "--sentence-model",
        metavar="FOLDER",
        help="rank by the model.onnx and tokenizer.json in it",
    )
    search.add_argument(
        "--probes",
        type=int,
        help="visit only this many cells of a vector index (default: exact)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    options.job(options, Warehouse(build_session(), options.warehouse, options.run_id))
