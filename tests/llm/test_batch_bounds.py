"""Tests that the pipeline limits the size of the Arrow batches sent to Python workers."""

import pytest

import corpus_pipeline
from skuloom.llm import decontamination
from tests.support import make_df

MAX_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def folder(spark, tmp_path):
    make_df(spark, "item_id bigint, text string", [(1, "marker 7")]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    spark.conf.unset(MAX_BATCH_BYTES_SETTING)
    yield str(tmp_path)
    spark.conf.unset(MAX_BATCH_BYTES_SETTING)


def test_text_batch_size_is_bounded(spark, folder, monkeypatch):
    original_holds_window = decontamination.holds_window

    def holds_window_with_size_check(texts, *args):
        assert texts.nbytes < 5 << 20
        return original_holds_window(texts, *args)

    monkeypatch.setattr(decontamination, "holds_window", holds_window_with_size_check)
    text_expr = "concat('marker ', id, ' ', repeat('x', 100000)) AS text"
    documents_df = spark.range(0, 120, 1, 1).selectExpr("id AS doc_id", text_expr)
    assert (
        corpus_pipeline.remove_contaminated(spark, documents_df, folder).count() == 119
    )


def test_preserves_user_configured_batch_size(spark, folder):
    spark.conf.set(MAX_BATCH_BYTES_SETTING, "1000000")
    corpus_pipeline.remove_contaminated(
        spark, make_df(spark, "doc_id bigint, text string", []), folder
    )
    assert spark.conf.get(MAX_BATCH_BYTES_SETTING) == "1000000"
