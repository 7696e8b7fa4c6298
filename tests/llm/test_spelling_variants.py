"""Tests for spelling variant grouping against a brute-force search of single-character edits."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from skuloom.llm import spelling_variants
from skuloom.llm.corpus import read_documents
from skuloom.llm.spelling_variants import count_words, group_spellings, extract_words
from tests.llm.support import documents, make_edge_case_documents, make_documents
from tests.support import (
    assert_rows_equal,
    assert_scalable,
    make_df,
    stored,
    collect_tuples,
)


def extract_letter_runs(text):
    return [
        run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def count_frequent_words(words):
    return {word: n for word, n in Counter(words).items() if len(word) >= 7 and n >= 2}


def expected_variant_groups(counts):
    neighbors = {word: set() for word in counts}
    deletion_index = {}
    length_counts = Counter(map(len, counts))
    for word in counts:
        for i in range(
            len(word)
            if length_counts[len(word)] + length_counts[len(word) - 1] > 1
            else 0
        ):
            deletion = word[:i] + word[i + 1 :]
            substitutions = deletion_index.setdefault((i, deletion), [])
            for neighbor in (
                [*substitutions, deletion] if deletion in counts else substitutions
            ):
                neighbors[word].add(neighbor)
                neighbors[neighbor].add(word)
            substitutions.append(word)
    top_neighbors = {
        word: min(candidates, key=lambda neighbor: (-counts[neighbor], neighbor))
        for word, candidates in neighbors.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 10 * counts[word]
    }

    def build_row(word):
        root = word
        while root in preferred_forms:
            root = preferred_forms[root]
        form = preferred_forms.get(word)
        return dict(
            word=word,
            form=form,
            root=root,
            n=counts[word],
            n_near=len(neighbors[word]),
            form_n=counts.get(form),
        )

    return [build_row(word) for word in counts]


def vocabulary(spark, counts):
    return make_df(spark, "word string, n bigint", list(counts.items())).repartition(3)


@pytest.mark.parametrize("block_words", [5, 10_000])
def test_dense_vocabulary_matches_brute_force_at_any_block_size(spark, block_words):
    rng = random.Random(1)
    words = [
        "".join(letters)
        for length in range(7)
        for letters in product("aé🙂:", repeat=length)
    ]
    counts = {
        word: rng.choice([1, 2, 10, 20, 100, 1000, 10_000])
        for word in ["", "a", *rng.sample(words, 3500)]
    }
    grouped_df = group_spellings(vocabulary(spark, counts), block_words=block_words)
    assert_rows_equal(assert_scalable(grouped_df), expected_variant_groups(counts))


def test_handles_ties_min_ratio_and_long_chains_without_broadcasts(
    spark, no_broadcasts
):
    chain = {"b" * i + "a" * (12 - i): 10**i for i in range(13)}
    counts = {
        **chain,
        "colours": 2,
        "colourz": 20,
        "colouré": 20,
        "flavour": 2,
        "flavours": 19,
    }
    actual = {
        word: form_and_root
        for word, *form_and_root in collect_tuples(
            group_spellings(vocabulary(spark, counts)), "word", "form", "root"
        )
    }
    assert {actual[word][1] for word in chain} == {"b" * 12}
    assert actual["colours"] == ["colourz", "colourz"] and actual["flavour"] == [
        None,
        "flavour",
    ]


def test_words_with_long_common_prefix_are_split_into_bounded_blocks(spark):
    counts = {"x" * 40 + "".join(suffix): 2 for suffix in product("abcdef", repeat=4)}
    blocks_df = spelling_variants._assign_blocks(
        vocabulary(spark, counts), 100
    ).selectExpr(f"{spelling_variants._BLOCK_KEY_SQL} AS block")
    assert max(Counter(collect_tuples(blocks_df, "block")).values()) <= 100


def test_long_words_are_compared_without_truncation(spark):
    base_word = "".join(random.Random(2).choices("abc", k=20_000))
    counts = {
        base_word: 50,
        base_word[:-1]: 2,
        "z" + base_word[1:]: 3,
        "zz" + base_word[2:]: 2,
    }
    grouped_df = group_spellings(vocabulary(spark, counts))
    assert collect_tuples(grouped_df, "n", "n_near", "form_n") == [
        (2, 1, None),
        (2, 1, 50),
        (3, 2, 50),
        (50, 2, None),
    ]


def test_sample_documents_match_brute_force(spark, data_dir):
    counts = count_frequent_words(
        word
        for record in stored(data_dir, "documents")
        for word in extract_letter_runs(record["text"])
    )
    grouped_df = group_spellings(
        count_words(extract_words(read_documents(spark, data_dir)))
    )
    assert_rows_equal(grouped_df, expected_variant_groups(counts))


def test_handles_edge_case_rows_and_empty_tables(spark):
    records = make_edge_case_documents() + make_documents(
        "ÉCOLIERS Écoliers écoliers, écoliers2écoliers", "a" * 30_000
    )
    counts = count_frequent_words(
        word for record in records for word in extract_letter_runs(record["text"])
    )
    assert counts["Écoliers"] == 2 and counts["écoliers"] == 3
    assert_rows_equal(
        group_spellings(count_words(extract_words(documents(spark, records)))),
        expected_variant_groups(counts),
    )
    assert (
        group_spellings(count_words(extract_words(documents(spark, [])))).count() == 0
    )
    with pytest.raises(ValueError, match="circle"):
        group_spellings(vocabulary(spark, {}), min_ratio=1)
