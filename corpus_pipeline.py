"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` side tables. All stages except the last preserve the input columns.
Every stage processes texts without truncation, accepts null ids, and returns no rows for empty input.
Stages that pass text to Python workers first cap the session's Arrow batch size to bound task memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skuloom.llm.corpus import limit_arrow_batch_size, read_corpus_table, read_documents
from skuloom.llm.decontamination import decontaminate
from skuloom.llm.kneser_ney import KneserNeyModel
from skuloom.llm.line_dedup import drop_boilerplate_lines
from skuloom.llm.near_dedup import drop_near_duplicates
from skuloom.llm.packing import pack_documents, explode_pieces
from skuloom.llm.quality import (
    drop_low_quality,
    split_holdout,
    select_trusted_documents,
)
from skuloom.llm.queries import END_OF_DOCUMENT, TOKENIZER_NAME
from skuloom.llm.tokenizer import TokenizerFile
from skuloom.sources.warehouse import Warehouse

# A page with more than this fraction of its bytes in frequent lines is treated as a near-duplicate article.
NEAR_DUPLICATE_THRESHOLD = 0.8


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty texts, and those with perplexity far above that of their language's trusted text.

    Null is treated as a separate language. Texts in a language with no trusted text are kept, and
    duplicate rows are either all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    train_df, holdout_df = split_holdout(
        select_trusted_documents(docs, read_corpus_table(spark, sf_dir, "labels"))
    )
    return drop_low_quality(docs, KneserNeyModel.fit(train_df), held_out=holdout_df)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many pages of a source. Every row is kept, even if its text becomes empty.

    Lines shared only by exact or near duplicates are left for the next stage, which keeps one document
    intact. Null and empty texts are unchanged, and rows with no source are grouped as a single site.
    """
    return drop_boilerplate_lines(
        docs, site="source", max_shared=NEAR_DUPLICATE_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null ids sort last, identical rows are kept at most once, and all texts with no words form one group.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Rows are checked independently. Texts with no words are kept, and items with no words never match.
    """
    limit_arrow_batch_size(spark)
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return each piece with its position and ids.

    A null or empty text yields only the end-of-document token. Duplicates are kept; other columns are dropped.
    """
    limit_arrow_batch_size(spark)
    return explode_pieces(
        pack_documents(docs, TokenizerFile.named(TOKENIZER_NAME), END_OF_DOCUMENT)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each output to Parquet.

    Tables are named after their stage and written to ``warehouse``, by default the session's scratch directory.
    A job restarted with the same run id resumes after the last completed stage.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if warehouse.has_published(name):
            docs = warehouse.read(name, warehouse.run_id)
        else:
            docs = warehouse.publish(name, stage(spark, docs, sf_dir))
    return docs
