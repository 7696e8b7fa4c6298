"""Jobs that train models on the catalog, save them and report holdout metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skuloom.operators import classifier, kmeans, relevance
from skuloom.plans import tables
from skuloom.runtime import run_concurrently
from skuloom.sources.warehouse import Warehouse


def propose_categories(
    catalog: DataFrame, aliases: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Publish each product's predicted category alongside its existing category, which is left unchanged."""
    products = classifier.with_labels(catalog, aliases)
    model = warehouse.publish(
        tables.CATEGORY_MODEL, classifier.fit_classifier(products)
    )
    existing_categories = products.selectExpr(
        "sku", "category", "label IS NOT NULL AS labelled"
    )
    predictions = classifier.predict_categories(model, products)
    proposals = warehouse.publish(
        tables.CATEGORY_PROPOSALS, existing_categories.join(predictions, "sku", "left")
    )
    accuracy = proposals.filter("labelled").selectExpr(
        "count(*) AS n_labelled",
        "avg(int(predicted_category <=> category)) AS held_out_accuracy",
    )
    warehouse.publish(tables.CATEGORY_ACCURACY, accuracy)
    return proposals


def train_ranking(
    catalog: DataFrame, queries: DataFrame, labels: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Train a ranker, publish its field weights and before/after NDCG, and return the reranked judged pairs."""
    ranking_result = relevance.learn_ranking(
        relevance.score_judged_pairs(catalog, queries, labels)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            tables.RANKING_WEIGHTS, ranking_result.weights.coalesce(1)
        ),
        lambda: warehouse.publish(tables.RANKING_REPORT, ranking_result.report),
    )
    return ranking_result.ranked


def find_product_families(
    product_vectors: DataFrame, warehouse: Warehouse, n_clusters: int = 64
) -> DataFrame:
    """Run k-means, publish the centroids, and return each vector's cluster and distance to its centroid."""
    assignments, centroids = kmeans.cluster_products(product_vectors, n_clusters)
    warehouse.publish(tables.CLUSTER_MEANS, centroids)
    return assignments
