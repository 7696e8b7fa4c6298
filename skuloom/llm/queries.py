"""Corpus operators with production settings, exposed as ``query(spark, data_dir)`` over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    expr,
    sha2,
    size,
    sort_array,
)

from skuloom.llm.corpus import as_hex, read_corpus_table, read_documents
from skuloom.llm.decontamination import find_contamination
from skuloom.llm.filter_audit import audit_filters, basic_filters
from skuloom.llm.kneser_ney import KneserNeyModel
from skuloom.llm.language_id import LanguageIdentifier
from skuloom.llm.line_dedup import drop_boilerplate_lines
from skuloom.llm.main_text import MainTextExtractor, generate_annotated_layouts
from skuloom.llm.near_dedup import find_near_duplicates
from skuloom.llm.packing import pack_documents, explode_pieces
from skuloom.llm.quality import (
    classify_quality,
    split_holdout,
    select_trusted_documents,
)
from skuloom.llm.spans import total_length
from skuloom.llm.substring_dedup import remove_repeated_substrings
from skuloom.llm.token_counts import SENTENCES, attribute_tokens
from skuloom.llm.tokenizer import TokenizerFile

TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matched benchmark items."""
    report = find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(
        array_distinct(array_compact(col("matches.item_id").cast("array<string>")))
    )
    return report.select(
        "doc_id",
        "n_words",
        total_length("spans").alias("n_hit"),
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether to keep it."""
    documents = read_documents(spark, data_dir)
    training, held_out = split_holdout(
        select_trusted_documents(
            documents, read_corpus_table(spark, data_dir, "labels")
        )
    )
    return classify_quality(documents, KneserNeyModel.fit(training), held_out=held_out)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its connected component at Hamming distance <= 4."""
    return find_near_duplicates(read_documents(spark, data_dir)).withColumn(
        "fingerprint", as_hex("fingerprint")
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document as a whole and count the tokens per sentence."""
    return attribute_tokens(
        read_documents(spark, data_dir), TokenizerFile.named(TOKENIZER_NAME), SENTENCES
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the ``held_out`` quarter of the documents."""
    documents = read_documents(spark, data_dir)
    is_held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = LanguageIdentifier.fit(documents.filter(~is_held_out)).predict(
        documents
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    sequences = pack_documents(
        read_documents(spark, data_dir),
        TokenizerFile.named(TOKENIZER_NAME),
        END_OF_DOCUMENT,
    )
    return explode_pieces(sequences).drop("token_ids")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total_length("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents without lines that appear on more than 2% of their source's pages."""
    return drop_boilerplate_lines(read_documents(spark, data_dir), site="source")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content, excluding menus, sidebars, notices, ads, forms and comments."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return (
        MainTextExtractor.fit(generate_annotated_layouts(pages))
        .extract(pages)
        .drop("blocks")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per source what four heuristic filters and exact deduplication remove in each of their 120 orderings."""
    return audit_filters(
        read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "labels"),
        basic_filters(),
    )


# DuckDB SQL reference implementations of three of the queries. Used only by tests and not designed to scale.

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, width, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS passage
    FROM split JOIN widths ON side = 'document' OR width = least(len(words), 10)
), hits AS (
    SELECT found.id, item.id::VARCHAR AS item_id, unnest(range(found.start, found.start + found.width)) AS word_no
    FROM windows found JOIN windows item USING (passage)
    WHERE found.side = 'document' AND item.side = 'item'
), totals AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, totals.id IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE side = 'document'
"""

BOILERPLATE_FREE_DOCUMENTS_SQL = r"""
WITH lines AS (
    SELECT site, text, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT DISTINCT coalesce(source, '') AS site, text, string_split(text, chr(10)) AS parts
          FROM documents WHERE text != '')
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13) || chr(160)) AS content FROM lines
), counted AS (
    SELECT *, count(DISTINCT text) OVER (PARTITION BY site, content) AS n_pages,
              count(DISTINCT text) OVER (PARTITION BY site) AS site_pages
    FROM trimmed
), judged AS (
    SELECT *, content != '' AND n_pages >= 3 AND n_pages / site_pages > 0.02 AS dropped FROM counted
), changed AS (
    SELECT site, text, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '') AS cleaned
    FROM judged GROUP BY site, text HAVING bool_or(dropped)
)
SELECT doc_id, coalesce(cleaned, documents.text) AS text, lang, source, coalesce(length(cleaned), n_chars) AS n_chars
FROM documents LEFT JOIN changed ON site = coalesce(source, '') AND changed.text = documents.text
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter
    FROM orders JOIN unnest(['A', 'B', 'C', 'D', 'E']) letters(letter) ON NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM orders WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(if(len(words) < 50, 'A', ''),
                  if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), outcomes AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps
), totals AS (
    SELECT part, filter_order, step, letter,
           sum(if(arrives AND NOT fails, n, 0))::BIGINT AS kept,
           sum(if(arrives AND fails, n, 0))::BIGINT AS removed,
           sum(if(fails AND NOT arrives, n, 0))::BIGINT AS redundant,
           sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(arrives AND fails AND good, n, 0))::BIGINT AS good_lost,
           sum(if(arrives AND fails AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM outcomes GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM totals
"""
