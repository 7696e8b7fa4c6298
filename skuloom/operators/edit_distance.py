"""Find strings within edit distance 1 or 2 using equi-joins instead of all-pairs comparison.

Two strings are within k edits if and only if they share a pattern with k wildcards, each matching
zero or one code point. Rolling hashes keep the work per string linear in its length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, xxhash64

from skuloom.kernels.affixes import NOTHING, continuations, wildcard_patterns
from skuloom.operators.lookup import Lookup
from skuloom.runtime import materialize, repartition_by_keys


def _one_wildcard_patterns(df: DataFrame, text: str) -> DataFrame:
    texts = df.filter(f"{text} IS NOT NULL").selectExpr(
        f"xxhash64({text}) AS id", f"make_valid_utf8({text}) AS text"
    )
    return texts.mapInArrow(
        wildcard_patterns,
        "id bigint, pattern bigint, place int, previous int, letter int",
    )


def one_edit_pairs(
    probes: DataFrame, probe_column: str, targets: DataFrame, target_column: str
) -> DataFrame:
    """Join rows whose strings differ by one inserted, deleted or substituted code point.

    A shared pattern identifies the edit that turns a probe into a target. The edit is applied and the
    result joined to the targets, so no pairs need discarding and hash collisions cannot cause false matches.
    The inputs must have distinct rows and disjoint column names; ``probes`` should be the smaller side.
    """
    target_df = _one_wildcard_patterns(targets, target_column).selectExpr(
        "pattern", "previous", "letter AS _letter"
    )
    # Inserting or deleting anywhere in a run of equal characters gives the same string. Keep the first position.
    is_redundant_edit = (
        f"least(letter, _letter) = {NOTHING} AND greatest(letter, _letter) = previous"
    )
    # Distinct strings sharing a pattern differ in one character, so there are no hot keys to count.
    probe_lookup = Lookup(
        _one_wildcard_patterns(probes, probe_column).drop("previous"), frequency="1"
    )
    edits = (
        probe_lookup.join_to(probe_lookup.sieve(target_df, "pattern"), ["pattern"])
        .filter(f"letter != _letter AND NOT ({is_redundant_edit})")
        .selectExpr(
            "id AS _probe",
            "place AS _before",
            f"place + if(letter = {NOTHING}, 1, 2) AS _after",
            "_letter",
        )
        .distinct()
    )
    new_char = f"if(_letter = {NOTHING}, '', decode(unhex(concat('0000FEFF', lpad(hex(_letter), 8, '0'))), 'UTF-32'))"
    edited_text = f"concat(left({probe_column}, _before), {new_char}, substring({probe_column}, _after))"
    return (
        edits.join(probes, col("_probe") == xxhash64(probe_column))
        .selectExpr(*probes.columns, f"{edited_text} AS {target_column}")
        .join(targets, target_column)
    )


def _with_group_key(df: DataFrame, text: str, group_by: Sequence[str]) -> DataFrame:
    """Return ``(text, fields, group, length)``, where ``group`` is a hash of the ``group_by`` columns."""
    texts = df.filter(f"{text} IS NOT NULL").selectExpr(
        f"{text} AS text", f"struct({', '.join(group_by)}) AS fields"
    )
    return texts.selectExpr("*", "xxhash64(fields) AS group", "length(text) AS length")


def _with_ids(df: DataFrame) -> DataFrame:
    return materialize(df.withColumn("id", monotonically_increasing_id()))


def _select_candidate_texts(
    df: DataFrame, text: str, group_by: Sequence[str]
) -> DataFrame:
    """Return the ``_with_group_key`` rows whose group has another string of similar length, each with an ``id``."""
    texts = _with_ids(_with_group_key(df, text, group_by))
    length_buckets = texts.selectExpr(
        "group", "explode(sequence(length - 2, length + 2)) AS length"
    )
    shared_buckets = (
        length_buckets.groupBy("group", "length").count().filter("count > 1")
    )
    return materialize(
        Lookup(shared_buckets, frequency="count").join_to(
            texts, ["group", "length"], "left_semi"
        )
    )


def _find_mismatch_positions(candidates: DataFrame) -> DataFrame:
    """Return ``(id, starts, ends)``: each string's first and last mismatch positions against others in its group."""
    texts = candidates.selectExpr("id", "group", "make_valid_utf8(text) AS text")
    affixes = texts.mapInArrow(
        continuations,
        "id bigint, affix bigint, is_suffix boolean, place int, letter int",
    )
    stats = affixes.groupBy("affix").agg(
        expr("count(*) AS n_texts"), expr("min(letter) < max(letter) AS forks")
    )
    return (
        Lookup(stats.filter("forks"), frequency="n_texts")
        .join_to(affixes, ["affix"], "left_semi")
        .groupBy("id")
        .agg(
            expr("collect_list(place) FILTER (WHERE NOT is_suffix) AS starts"),
            expr("collect_list(place) FILTER (WHERE is_suffix) AS ends"),
        )
    )


def _two_wildcard_patterns(candidates: DataFrame) -> DataFrame:
    """Return ``(id, pattern)``; strings in a group share a pattern if and only if they are within two edits.

    The first edit can be placed at the first mismatch between two strings. The second is at the last
    mismatch or immediately after the first edit. Wildcards are therefore needed only at the positions
    from ``_find_mismatch_positions``, which are few even for long strings. Patterns use a 128-bit hash.
    """
    parts = "kind, left(text, start), substring(text, opened + 1, closed - opened), substring(text, end + 1)"
    texts = candidates.selectExpr(
        "id", "text", "length", "sha2(to_json(fields), 256) AS kind"
    )
    return (
        repartition_by_keys(
            texts.join(_find_mismatch_positions(candidates), "id"), "id"
        )
        .selectExpr("* EXCEPT (starts)", "explode(starts) AS start")
        .selectExpr(
            "* EXCEPT (ends)",
            "explode(array_union(ends, sequence(start, least(start + 2, length)))) AS end",
        )
        .filter("end >= start")
        .selectExpr("*", "explode(array(start, start + 1)) AS opened")
        .selectExpr("*", "explode(array(end - 1, end)) AS closed")
        .filter("opened <= closed")
        .selectExpr(
            "id",
            f"struct(xxhash64({parts}) AS half, xxhash64(1, {parts}) AS other_half) AS pattern",
        )
    )


def two_edit_links(df: DataFrame, text: str, group_by: Sequence[str]) -> DataFrame:
    """Return ``(<text>_a, <text>_b)``: a subset of ``two_edit_pairs`` with the same connected components.

    Each string is linked to one representative per pattern, which avoids generating all pairs
    within a pattern.
    """
    candidates = _select_candidate_texts(df, text, group_by)
    return (
        _two_wildcard_patterns(candidates)
        .selectExpr(
            "id",
            "min(id) OVER (PARTITION BY pattern.half, pattern.other_half) AS representative",
        )
        .filter("id != representative")
        .distinct()
        .join(
            candidates.selectExpr("id AS representative", f"text AS {text}_a"),
            "representative",
        )
        .join(candidates.selectExpr("id", f"text AS {text}_b"), "id")
        .select(f"{text}_a", f"{text}_b")
    )


def _join_on_patterns(
    candidates: DataFrame, left: DataFrame, right: DataFrame, text: str, wanted: str
) -> DataFrame:
    """Join ``left`` and ``right`` on pattern and keep the pairs ``(a, b)`` that satisfy the ``wanted`` predicate."""
    left = left.selectExpr("pattern.*", "id AS a_id")
    right = right.selectExpr("pattern.*", "id AS b_id")
    pairs = (
        left.join(right.hint("merge"), ["half", "other_half"])
        .filter("a_id != b_id")
        .select("a_id", "b_id")
    )
    # Verify candidate pairs against the actual values to rule out hash collisions.
    return (
        pairs.distinct()
        .join(candidates.selectExpr("id AS a_id", "text AS a", "fields"), "a_id")
        .join(
            candidates.selectExpr("id AS b_id", "text AS b", "fields"),
            ["b_id", "fields"],
        )
        .filter(wanted)
        .selectExpr(
            f"a AS {text}_a",
            f"b AS {text}_b",
            "levenshtein(a, b, 2) AS distance",
            "fields.*",
        )
        .filter("distance > 0")
    )


def two_edit_pairs(df: DataFrame, text: str, group_by: Sequence[str]) -> DataFrame:
    """Find pairs of distinct strings that are one or two edits apart and match on the ``group_by`` columns.

    Returns those columns, ``<text>_a`` < ``<text>_b`` and ``distance``; group matching is null-safe.
    Only strings within this distance are joined, regardless of group size.
    """
    candidates = _select_candidate_texts(df, text, group_by)
    patterns = _two_wildcard_patterns(candidates)
    return _join_on_patterns(candidates, patterns, patterns, text, "a < b")


def _filter_by_similar_length(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Keep rows for which ``reference`` has a string of similar length in the same group."""
    length_buckets = reference.selectExpr(
        "group", "explode(sequence(length - 2, length + 2)) AS length"
    ).distinct()
    return Lookup(length_buckets).join_to(df, ["group", "length"], "left_semi")


def two_edit_matches(
    probes: DataFrame, targets: DataFrame, text: str, group_by: Sequence[str]
) -> DataFrame:
    """Find pairs like ``two_edit_pairs``, with ``<text>_a`` from ``probes`` and ``<text>_b`` from ``targets``.

    Targets are never paired with each other, and no patterns are generated for groups without a probe.
    """
    probe_df = _with_group_key(probes, text, group_by)
    target_df = _filter_by_similar_length(
        _with_group_key(targets, text, group_by), probe_df
    )
    # Assign negative IDs to probes to distinguish their patterns from those of targets.
    ids = monotonically_increasing_id()
    candidates = materialize(
        probe_df.withColumn("id", -1 - ids).unionByName(target_df.withColumn("id", ids))
    )
    patterns = materialize(_two_wildcard_patterns(candidates))
    return _join_on_patterns(
        candidates,
        patterns.filter("id < 0"),
        patterns.filter("id >= 0"),
        text,
        "a != b",
    )
