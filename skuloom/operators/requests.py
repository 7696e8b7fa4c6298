"""Parse raw search endpoint requests into queries and build responses from the results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit, try_element_at

from skuloom.functions.scoring import DEFAULT_TOP_K
from skuloom.functions.text import strip
from skuloom.functions.urls import first_parameter, target_parameters, target_path

# The endpoint path and the mapping from URL parameters to query columns.
SEARCH_PATH = "/search"
PARAMETERS = {
    "q": "query",
    "producent": "manufacturer",
    "kategoria": "category",
    "top": "top",
}

OK = 200
ERROR_MESSAGES = {
    400: "The parameter q is missing.",
    404: f"Unknown path; use {SEARCH_PATH}?q=...",
    500: "The parameter top is not a whole number.",
}


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming requests. Rows with the same ``request_id`` are assumed identical."""
    return requests.dropDuplicates(["request_id"])


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``status`` and, where it is 200, ``query``, ``manufacturer``, ``category`` and ``top_k``."""
    status_expr = f"""CASE WHEN NOT path <=> '{SEARCH_PATH}' THEN 404
                      WHEN NOT top RLIKE '^[+-]?[0-9]{{1,9}}$' THEN 500
                      WHEN query IS NULL THEN 400
                      ELSE {OK} END AS status"""
    return (
        requests.withColumns(
            {"path": target_path("target"), "parameters": target_parameters("target")}
        )
        .withColumns(
            {
                column: first_parameter("parameters", name)
                for name, column in PARAMETERS.items()
            }
        )
        .withColumn("top", strip("top"))
        .selectExpr("*", status_expr)
        .selectExpr(
            *requests.columns,
            "status",
            *(
                f"if(status = {OK}, {column}, NULL) AS {column}"
                for column in ("query", "manufacturer", "category")
            ),
            f"if(status = {OK}, coalesce(try_cast(top AS int), {DEFAULT_TOP_K}), NULL) AS top_k",
        )
    )


def accepted_queries(parsed_requests: DataFrame) -> DataFrame:
    """Return valid requests as a table of queries, using ``request_id`` as the ``query_id``."""
    return parsed_requests.filter(f"status = {OK}").selectExpr(
        "request_id AS query_id", "query", "manufacturer", "category", "top_k"
    )


def refused_requests(parsed_requests: DataFrame) -> DataFrame:
    """Return invalid requests with their original columns, ``status`` and an ``error`` message."""
    messages = create_map(
        *(lit(part) for entry in ERROR_MESSAGES.items() for part in entry)
    )
    rejected = parsed_requests.filter(f"status != {OK}").drop(
        "query", "manufacturer", "category", "top_k"
    )
    return rejected.withColumn("error", try_element_at(messages, "status"))


def build_responses(parsed_requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Build a status and JSON body for every request, given the result documents of the accepted requests."""
    ok_responses = documents.selectExpr(
        "query_id AS request_id", f"{OK} AS status", "query", "n_results", "body"
    )
    error_responses = refused_requests(parsed_requests).selectExpr(
        "request_id", "status", "0 AS n_results", "to_json(struct(error)) AS body"
    )
    return ok_responses.unionByName(error_responses, allowMissingColumns=True)
