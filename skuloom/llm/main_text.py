"""Extract the main content of web pages by classifying DOM nodes with boosted trees."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, length
from pyspark.sql.types import StructType

from skuloom.llm.kernels import dom_features, layouts
from skuloom.llm.kernels.boosting import BoostedTrees, fit_trees
from skuloom.runtime import materialize, repartition_by_keys

_PLACEHOLDER_TEXT = "Words stand in for the prose of pages that have none, so that layouts can still be told apart."


def _sample_html(pages: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct pages by hash and return their HTML as ``text``."""
    modulus = max(pages.count() // (4 * sample_size), 1)
    hashed_pages = pages.filter("html != ''").selectExpr(
        "html AS text", "xxhash64(html) AS draw"
    )
    return (
        hashed_pages.filter(f"pmod(draw, {modulus}) = 0")
        .distinct()
        .orderBy("draw")
        .limit(sample_size)
        .select("text")
    )


def generate_annotated_layouts(
    pages: DataFrame, n_layouts: int = 8000, max_sources: int = 100
) -> DataFrame:
    """Generate synthetic annotated ``html`` for training when no labeled pages are available.

    Words from up to ``max_sources`` pages populate random layouts containing an article, menus,
    sidebars, notices, ads, forms and comments. Layouts use HTML5 elements, descriptive class names
    or neither, so the model must also learn to recognize an article without markup hints.
    """
    spark = pages.sparkSession
    source_words = (
        _sample_html(pages, max_sources)
        .mapInArrow(layouts.source_words, "words string")
        .toArrow()
    )
    broadcast_words = spark.sparkContext.broadcast(
        sorted(filter(None, source_words["words"].to_pylist())) or [_PLACEHOLDER_TEXT]
    )
    seeds = spark.range(n_layouts, numPartitions=-(-n_layouts // 500))
    return materialize(
        seeds.mapInArrow(
            lambda batches: layouts.generate_pages(batches, broadcast_words.value),
            "html string",
        )
    )


@dataclass(frozen=True)
class MainTextExtractor:
    """Boosted-tree model that scores DOM nodes by subtree density, tags, attribute tokens, depth and siblings."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        annotated_pages: DataFrame,
        max_pages: int = 8000,
        nodes_per_page: int = 200,
        n_trees: int = 160,
    ) -> MainTextExtractor:
        """Train on ``html`` where ``data-main="1"`` marks the article and ``data-main="0"`` marks boilerplate in it.

        Node features are computed on the executors. Up to ``nodes_per_page`` nodes (about 100 bytes each)
        from each of up to ``max_pages`` pages are then collected to the driver to fit the trees.
        """
        examples = repartition_by_keys(
            _sample_html(annotated_pages, max_pages), "text"
        ).mapInArrow(
            lambda batches: dom_features.training_examples(batches, nodes_per_page),
            "examples binary",
        )
        features, labels = dom_features.unpack_examples(
            examples.toArrow()["examples"].to_pylist()
        )
        if not labels.any():
            raise ValueError("No page has text that is marked as main content.")
        return cls(fit_trees(features, labels, n_trees))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``(page_id, url, text, n_chars, blocks, n_dropped_blocks)`` for every page, without a shuffle.

        ``blocks`` holds the article's headings, paragraphs, list items and table cells in document order,
        with character references decoded and whitespace collapsed. ``text`` joins them with spaces.
        Dropping an element drops its whole subtree, and elements left without content are also dropped.

        Null or empty HTML and pages without an article produce empty text. Malformed markup is parsed
        on a best-effort basis, with no limit on page length or depth. Null IDs and URLs are passed
        through, duplicate rows are processed independently, and other columns are dropped.
        """
        trees = self.trees
        input_df = pages.selectExpr("page_id", "url", "make_valid_utf8(html) AS text")
        blocks_schema = StructType.fromDDL(
            "blocks array<string>, n_dropped_blocks bigint"
        )
        extracted = input_df.mapInArrow(
            lambda batches: dom_features.extract_main_blocks(batches, trees),
            StructType([*input_df.drop("text").schema, *blocks_schema]),
        )
        text = array_join("blocks", " ")
        return extracted.select(
            "page_id",
            "url",
            text.alias("text"),
            length(text).cast("bigint").alias("n_chars"),
            *blocks_schema.names,
        )
