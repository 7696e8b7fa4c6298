"""Read and write the product table, enforcing its constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skuloom.runtime import estimate_task_count
from skuloom.sources.buckets import BucketSpec
from skuloom.sources.warehouse import Warehouse

BUCKETS_SETTING = "spark.skuloom.catalogBuckets"

# The largest power of two that Spark allows as a bucket count.
_MAX_BUCKETS = 1 << 16


class InvalidCatalogError(ValueError):
    """Raised when products violate a constraint of the product table."""


def check_catalog(products: DataFrame) -> None:
    """Validate that every product has a unique SKU, a name and a manufacturer."""
    violations = products.selectExpr(
        "count(sku) - count(DISTINCT sku) AS `repeat a catalog number`",
        "count_if(sku IS NULL) AS `lack a catalog number`",
        "count_if(name IS NULL) AS `lack a name`",
        "count_if(manufacturer IS NULL) AS `lack a manufacturer`",
    ).first()
    errors = [
        f"{count} rows {violation}"
        for violation, count in violations.asDict().items()
        if count
    ]
    if errors:
        raise InvalidCatalogError("; ".join(errors))


def get_catalog_bucket_spec(products: DataFrame) -> BucketSpec:
    """Return a SKU bucket spec with ``spark.skuloom.catalogBuckets`` buckets, or a size-based estimate if unset.

    The estimate is rounded up to a power of two, so it changes only once per doubling of the catalog.
    """
    default_buckets = min(
        1 << (estimate_task_count(products) - 1).bit_length(), _MAX_BUCKETS
    )
    return BucketSpec(
        "sku",
        int(products.sparkSession.conf.get(BUCKETS_SETTING, str(default_buckets))),
    )


def publish_catalog(
    warehouse: Warehouse, table_name: str, products: DataFrame
) -> DataFrame:
    """Overwrite a product table if the products pass validation."""
    bucket_spec = get_catalog_bucket_spec(products)
    return warehouse.publish(
        table_name,
        bucket_spec.arrange(products),
        check=check_catalog,
        buckets=bucket_spec,
    )


def build_corpus(products: DataFrame) -> DataFrame:
    """Return each product's SKU, search text and row number, replacing null text with an empty string."""
    return products.selectExpr("sku", "coalesce(search_text, '') AS text", "row_no")
