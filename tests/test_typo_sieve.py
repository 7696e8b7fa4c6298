"""Typo matching shuffles only a small part of the catalog, even with too many typos to broadcast."""

from hashlib import md5

from skuloom.operators.edit_distance import one_edit_pairs
from skuloom.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.shuffles import get_shuffle_row_counts
from tests.support import make_df


def test_unmatched_patterns_are_filtered_before_shuffle(spark, no_broadcasts):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    skus = [md5(str(i).encode()).hexdigest()[:10] for i in range(2000)]
    expected = sorted((f"{sku[:4]}?{sku[5:]}", sku) for sku in skus[:50])
    typos_df = make_df(spark, "typo string", [(typo,) for typo, _ in expected])
    pairs_df = one_edit_pairs(
        typos_df, "typo", make_df(spark, "sku string", zip(skus)), "sku"
    )
    assert sorted((row.typo, row.sku) for row in pairs_df.collect()) == expected
    # Each SKU generates 21 patterns.
    assert 0 < max(get_shuffle_row_counts([pairs_df], "pattern")) < 0.1 * 21 * len(skus)
