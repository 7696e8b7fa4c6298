"""Computing a catalog's TF-IDF weights does not shuffle the postings of frequent terms."""

import pytest

from skuloom.operators import tfidf
from skuloom.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from skuloom.operators.term_search import TermIndex
from tests.shuffles import checkpointed, get_shuffle_row_counts
from tests.support import assert_rows_equal, make_df, make_product_records


@pytest.mark.parametrize("limit", [2000, 1 << 20])
def test_only_rare_term_postings_are_shuffled(spark, no_broadcasts, limit):
    spark.conf.set(BROADCAST_LIMIT_SETTING, limit)
    products = make_product_records(
        *({"search_text": f"low low form glass beaker no{i}"} for i in range(100))
    )
    index = TermIndex.build(make_df(spark, "catalog_products", products), key="sku")
    with checkpointed() as checkpoints:
        weights_df = index.unit_weights()
    actual = [row.asDict() for row in weights_df.collect()]
    assert_rows_equal(
        actual,
        tfidf.unit_weights(
            index.counts, "sku", Lookup(index.vocabulary, frequency="df")
        ),
    )
    assert max(
        get_shuffle_row_counts([*checkpoints, weights_df], "sku", "term"), default=0
    ) <= 2 * len(products)
