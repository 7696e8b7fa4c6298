"""Tests that an input table is repartitioned on read only if most cores would otherwise be idle."""

import pytest

from skuloom.queries import inputs
from tests.support import make_feed_records, make_df, get_physical_plan


@pytest.mark.parametrize(("n_files", "is_shuffled"), [(1, True), (4, False)])
def test_repartitions_feed_only_when_too_few_files(
    spark, tmp_path, n_files, is_shuffled
):
    df = make_df(spark, "feed_rows", make_feed_records(*[{}] * 40))
    df.repartition(n_files).write.parquet(str(tmp_path / "feed_rows.parquet"))
    feed = inputs.feed(spark, str(tmp_path))
    assert ("Exchange" in get_physical_plan(feed)) == is_shuffled and feed.count() == 40
