"""Input table schemas and column groups shared across jobs."""

INPUT_TABLES = {
    "feed_rows": """
        src_order bigint, name string, sku string, manufacturer string, category_raw string,
        pack_raw string, price_raw string, attributes string, delivery_id bigint,
        exported_at timestamp, received_at timestamp""",
    "feed_files": "file_id bigint, file_name string, received_at timestamp, content string",
    "category_aliases": "alias string, category string",
    "snapshot_pages": """
        page_id bigint, url string, manufacturer string, sku_prefix string,
        fetched_at timestamp, html string""",
    "catalog_products": """
        sku string, name string, manufacturer string, category string, category_imputed boolean,
        pack_qty double, pack_unit string, price double, price_missing boolean, attributes string,
        description string, specs array<string>, description_source string, note string,
        search_text string, row_no bigint""",
    "product_vectors": "sku string, embedding array<float>",
    "search_queries": """
        query_id bigint, query string, manufacturer string, category string, top_k int,
        asked_at timestamp, embedding array<float>""",
    "search_requests": "request_id bigint, requested_at timestamp, target string",
    "relevance_labels": "query_id bigint, sku string, grade int",
    "sentence_model": "model_id bigint, model_onnx binary, tokenizer_json binary",
}

# Raw string columns of a feed row, excluding the SKU.
RAW_FIELDS = (
    "name",
    "manufacturer",
    "category_raw",
    "pack_raw",
    "price_raw",
    "attributes",
)

# Product columns after cleaning and before category imputation.
TYPED_COLUMNS = (
    "sku",
    "name",
    "manufacturer",
    "category",
    "category_raw",
    "pack_qty",
    "pack_unit",
    "pack_raw",
    "price",
    "price_missing",
    "attributes",
    "src_order",
)

# Columns of a fully normalized feed product.
NORMALIZED_COLUMNS = (
    *TYPED_COLUMNS[:-1],
    "category_imputed",
    "search_text",
    "src_order",
)

# Types of the enrichment columns, which come only from manufacturer pages.
ENRICHMENT_TYPES = {
    "description": "string",
    "specs": "array<string>",
    "description_source": "string",
    "note": "string",
}
