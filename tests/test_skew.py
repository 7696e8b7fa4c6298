"""Tests for operators that handle data skew by spreading hot keys across tasks."""

import random
from itertools import combinations, product

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from skuloom.operators import edit_distance
from skuloom.operators.components import with_components
from skuloom.operators.edit_distance import (
    one_edit_pairs,
    two_edit_links,
    two_edit_matches,
    two_edit_pairs,
)
from skuloom.operators.lookup import Lookup
from skuloom.operators.ordering import (
    join_top_per_group,
    top_per_group,
    with_previous,
    with_rank,
    with_row_numbers,
)
from tests.brute_force import (
    components,
    group_records,
    find_one_edit_matches,
    is_within_edit_distance,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    rows,
    collect_tuples,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half the rows share one key and some keys are null."""
    return spark.range(6000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 700 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, lopsided, no_broadcasts, how):
    lookup_df = spark.range(600).selectExpr("int(id % 400) AS key", "id AS value")
    joined_df = Lookup(lookup_df).join_to(lopsided, ["key"], how)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, lopsided.join(lookup_df, "key", how))


def test_salted_lookup_spreads_hot_key_across_partitions(
    spark, lopsided, no_broadcasts
):
    joined_df = Lookup(spark.range(700).toDF("key")).join_to(lopsided, ["key"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_rows = rows(joined_df.withColumn("task", spark_partition_id()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(map(len, group_records(joined_rows, "task").values())) < 0.4 * len(
        joined_rows
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, lopsided):
    small_df = spark.range(10).selectExpr(
        "id AS key", "array(map('a', repeat('x', 10))) AS value"
    )
    large_df = spark.range(70).selectExpr(
        "id AS key", "array(struct(repeat('x', 1000000))) AS value"
    )
    assert "BroadcastHashJoin [key" in get_physical_plan(
        Lookup(small_df).join_to(lopsided, ["key"])
    )
    assert "SortMergeJoin [key" in get_physical_plan(
        Lookup(large_df).join_to(lopsided, ["key"])
    )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_group(lopsided, limit):
    expected_df = lopsided.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id DESC) AS rank"
    )
    assert_rows_equal(
        top_per_group(lopsided, ["key"], [desc("id")], limit),
        expected_df.filter(f"rank <= {limit}"),
    )


def test_top_per_group_applies_partial_limit_before_shuffle(lopsided):
    assert "Partial" in get_physical_plan(top_per_group(lopsided, ["key"], ["id"], 3))


def test_join_top_per_group_respects_request_depth(spark, lopsided):
    requests_df = make_df(
        spark,
        "request int, key bigint, depth int",
        [(1, 0, 1), (2, 0, 5), (3, 0, 999_999_999), (4, -1, 3)],
    )
    rows_by_request = group_records(
        rows(
            join_top_per_group(requests_df, lopsided, ["key"], ["id"]).orderBy("rank")
        ),
        "request",
    )
    ids = {
        request: [row["id"] for row in request_rows]
        for request, request_rows in rows_by_request.items()
    }
    assert ids == {1: [0], 2: [0, 2, 4, 6, 8], 3: list(range(0, 6000, 2))}


def test_lag_and_rank_continue_across_chunk_boundaries(lopsided):
    non_null_df = lopsided.dropna()
    window = "OVER (PARTITION BY key ORDER BY id)"
    expected = rows(
        non_null_df.selectExpr(
            "*", f"lag(id) {window} AS previous_id", f"row_number() {window} AS rank"
        )
    )
    assert_rows_equal(with_previous(non_null_df, ["key"], ["id"], "id"), expected)
    assert_rows_equal(with_rank(non_null_df, ["key"], ["id"]), expected)


def test_new_row_numbers_increase_from_above_existing_max(spark, lopsided):
    numbered_df = with_row_numbers(
        lopsided.repartition(3), ["id"], after=make_df(spark, "row_no bigint", [(41,)])
    )
    row_numbers = [row_no for _, row_no in collect_tuples(numbered_df, "id", "row_no")]
    assert row_numbers == sorted(set(row_numbers)) and row_numbers[0] > 41


SHORT_TEXTS = [
    "".join(letters) for size in range(5) for letters in product("aż🧪", repeat=size)
]


def test_one_edit_pairs_returns_all_pairs_at_distance_one(spark):
    texts_df = make_df(
        spark,
        "a string",
        [(text,) for text in [*SHORT_TEXTS, "a" * 3000, "a" * 2999 + "b"]],
    )
    all_texts = [text for (text,) in collect_tuples(texts_df, "a")]
    expected = [
        (a, b) for a in SHORT_TEXTS for b in find_one_edit_matches(a, all_texts)
    ]
    expected += [("a" * 3000, "a" * 2999 + "b"), ("a" * 2999 + "b", "a" * 3000)]
    assert collect_tuples(
        one_edit_pairs(texts_df, "a", texts_df.toDF("b"), "b"), "a", "b"
    ) == sorted(expected)


def test_two_edit_pairs_matches_brute_force_per_group(spark):
    group_by_text = {
        text: [None, None, "x"][i % 3] for i, text in enumerate(SHORT_TEXTS)
    }
    expected = [
        (a, b, 1 if is_within_edit_distance(a, b, 1) else 2)
        for a, b in combinations(sorted(group_by_text), 2)
        if group_by_text[a] == group_by_text[b] and is_within_edit_distance(a, b, 2)
    ]
    pairs_df = two_edit_pairs(
        make_df(spark, "word string, kind string", group_by_text.items()),
        "word",
        ["kind"],
    )
    assert collect_tuples(pairs_df, "word_a", "word_b", "distance") == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(100)] + [(400, leaf) for leaf in range(200, 400)]
    edges += [
        (rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(200)
    ] + [(950, 950)]
    components_df = with_components(
        spark.range(1000).toDF("node"), make_df(spark, "a bigint, b bigint", edges)
    )
    expected = [
        (node, min(members), len(members))
        for node, members in components(range(1000), edges).items()
    ]
    assert collect_tuples(components_df, "node", "root", "component_size") == expected


def test_two_edit_links_preserves_connected_components(spark):
    rng = random.Random(4)
    texts = sorted(
        {"".join(rng.choices("aż🧪", k=rng.randint(0, 7))) for _ in range(900)}
    )
    group_by_text = {text: rng.choice([None, *map(str, range(120))]) for text in texts}
    pairs = {
        (a, b)
        for a, b in combinations(texts, 2)
        if group_by_text[a] == group_by_text[b] and is_within_edit_distance(a, b, 2)
    }
    edges_df = two_edit_links(
        make_df(spark, "word string, kind string", group_by_text.items()),
        "word",
        ["kind"],
    )
    edges = {
        tuple(sorted(edge)) for edge in collect_tuples(edges_df, "word_a", "word_b")
    }
    assert edges <= pairs and components(texts, edges) == components(texts, pairs)


def test_two_edit_links_stays_sparse_for_sequential_skus(spark):
    skus_df = spark.range(10_000, 12_000).selectExpr(
        "concat('AB-', id) AS sku", "'same' AS kind"
    )
    assert two_edit_links(skus_df, "sku", ["kind"]).count() < 25 * 2000


def test_long_word_patterns_use_linear_space(spark, monkeypatch):
    lookups = []
    monkeypatch.setattr(
        edit_distance,
        "Lookup",
        lambda *args, **kwargs: lookups.append(Lookup(*args, **kwargs)) or lookups[-1],
    )
    word = "".join(random.Random(1).choices("abcdef", k=12_000))
    assert (
        one_edit_pairs(
            make_df(spark, "a string", [(word,)]),
            "a",
            make_df(spark, "b string", [(word[1:],)]),
            "b",
        ).count()
        == 1
    )
    assert 0 < sum(lookup.stats["n_bytes"] for lookup in lookups) < 100 * len(word)


def test_two_edit_pairs_matches_brute_force_for_each_isolated_pair(spark):
    texts = [
        "".join(letters) for size in range(7) for letters in product("aż", repeat=size)
    ]
    pairs = list(combinations(sorted(texts), 2))
    words_df = make_df(
        spark,
        "word string, kind int",
        [(text, i) for i, pair in enumerate(pairs) for text in pair],
    )
    expected = [
        (a, b, 1 if is_within_edit_distance(a, b, 1) else 2)
        for a, b in pairs
        if is_within_edit_distance(a, b, 2)
    ]
    assert (
        collect_tuples(
            two_edit_pairs(words_df, "word", ["kind"]), "word_a", "word_b", "distance"
        )
        == expected
    )


def test_one_edit_pairs_handles_special_code_points(spark, no_broadcasts):
    targets = [f"a{char}b" for char in ("", "\0", "\ufeff", "\ufffe", "\U0010ffff")]
    candidates_df = make_df(
        spark, "b string", [(text,) for text in [*targets, None, "a-b", "b-a"]]
    )
    pairs_df = one_edit_pairs(
        make_df(spark, "a string", [("a-b",), (None,)]), "a", candidates_df, "b"
    )
    assert collect_tuples(pairs_df, "b") == [(text,) for text in sorted(targets)]


def test_long_texts_match_with_bounded_pattern_count(spark):
    base = "".join(random.Random(3).choices("ABC123", k=10_000))
    texts = {
        "stem": base,
        "ends": f"x{base[1:-1]}",
        "middle": f"{base[:4000]}ż{base[4000:7000]}y{base[7001:]}",
    }
    texts |= {
        "far": f"z{base[1:5000]}z{base[5001:]}z",
        "run": "0" * 10_000,
        "shorter run": "0" * 9998,
    }
    skus_df = make_df(
        spark, "sku string, kind string", [(text, None) for text in texts.values()]
    )
    name_by_text = {text: name for name, text in texts.items()}
    expected = {
        frozenset(pair)
        for pair in (("stem", "ends"), ("stem", "middle"), ("run", "shorter run"))
    }
    for pairs_df in (
        two_edit_pairs(skus_df, "sku", ["kind"]),
        two_edit_links(skus_df, "sku", ["kind"]),
        two_edit_matches(skus_df, skus_df, "sku", ["kind"]),
    ):
        assert {
            frozenset(map(name_by_text.get, pair))
            for pair in collect_tuples(pairs_df, "sku_a", "sku_b")
        } == expected
    assert (
        edit_distance._two_wildcard_patterns(
            edit_distance._select_candidate_texts(skus_df, "sku", ["kind"])
        ).count()
        < 300
    )


def test_top_per_group_with_large_limit_spreads_group_across_partitions(spark):
    ranked_df = top_per_group(
        spark.range(8000).selectExpr("id", "0 AS key"), ["key"], ["id"], 999_999_999
    )
    rows_by_partition = group_records(
        rows(ranked_df.withColumn("task", spark_partition_id())), "task"
    )
    assert max(map(len, rows_by_partition.values())) < 0.4 * 8000
