"""Tests for column expressions, using fixed cases and random text."""

import random
from urllib.parse import unquote_plus

from pyspark.sql.functions import col, lit, struct

from skuloom.functions import fields, scoring, text, urls
from skuloom.operators.standardize import with_category
from skuloom.sources.aliases import build_alias_table
from tests.brute_force import count_terms
from tests.support import make_df, rows, collect_tuples


def evaluate(spark, inputs, *functions):
    result = make_df(spark, "raw string", [(raw,) for raw in inputs]).select(
        "raw", struct(*(f("raw") for f in functions))
    )
    return {
        raw: tuple(values) if len(functions) > 1 else values[0]
        for raw, values in result.collect()
    }


def random_texts(fragments, count=3000):
    rng = random.Random(1)
    return {"".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(count)}


def test_trims_and_collapses_unicode_whitespace(spark):
    texts = random_texts([*text.WHITE_SPACE, "a", "Ł", "\N{ZERO WIDTH SPACE}", "b c"])
    expected = {
        raw: (raw.strip() or None, " ".join(raw.split()) or None) for raw in texts
    }
    assert evaluate(spark, texts, text.trimmed, text.squeezed) == expected


def test_parses_package_quantity_unit_and_notation(spark):
    cases = {
        "x50": (50, "szt", "times"),
        " X24\n": (24, "szt", "times"),
        "50-PACK": (50, "szt", "pack"),
        "1,5-pack": (1.5, "-pack", "unit"),
        "50": (50, "nieznana", "bare"),
        "1,5": (1.5, "nieznana", "bare"),
        "50 -": (50, "nieznana", "unit"),
        "50szt": (50, "szt", "unit"),
        "50\xa0szt.": (50, "szt", "unit"),
        "50 test.": (50, "szt", "unit"),
        "50 test": (50, "test", "unit"),
        "96 Reactions": (96, "rxn", "unit"),
        "1,5 ML": (1.5, "ml", "unit"),
        "5.": (5, ".", "unit"),
        **dict.fromkeys(
            ["5 µl", "2 x 48", "x 5", "box", "٥ ml"], (None, None, "other")
        ),
        **dict.fromkeys([None, "", " \t"], (None, None, "blank")),
    }
    assert (
        evaluate(
            spark,
            cases,
            fields.package_quantity,
            fields.package_unit,
            fields.package_notation,
        )
        == cases
    )


def test_parses_prices(spark):
    cases = {
        **dict.fromkeys(["1021 zl", "PLN 1021", "1021,00", "1021", "1.021,-"], 1021),
        **dict.fromkeys(["1,234.56", "1.234"], 1.23),
        **dict.fromkeys(["ok. 120", "12,50,00", "1.2345.6", "n/a", ".", "", None]),
        "1.234,56": 1234.56,
        "2 450 zł": 2,
        "-15": 15,
        ",5": 0.5,
        "2.675": 2.68,
        "1,005": 1.01,
        "2.67499999999999999999": 2.67,
        "1" + "0" * 50: 1e50,
    }
    assert evaluate(spark, cases, fields.price) == cases


def test_detects_suspect_prices_and_notation_shapes(spark):
    cases = {
        "2 450 zł": (True, "9 9 zł"),
        "1.234": (True, "9.9"),
        "1.234,50": (False, "9.9,9"),
        " 2,5  ML": (False, "9,9 ml"),
    }
    assert (
        evaluate(spark, cases, fields.price_is_suspect, fields.notation_shape) == cases
    )


def test_sku_family_strips_only_uppercase_letter_or_dash_one_suffix(spark):
    unsuffixed = [
        "AB-10001",
        "AB-10001a",
        "AB-10001-2",
        "AB-10001AB",
        "AB-100011A",
        "ab-10001A",
        "AB-10001A\n",
    ]
    expected = {"AB-10001A": "AB-10001", "AB-10001-1": "AB-10001"} | {
        sku: sku for sku in unsuffixed
    }
    assert evaluate(spark, expected, fields.sku_family) == expected


def test_maps_categories_with_default_aliases(spark):
    raw_categories = [" PCR Reagents\xa0", "pcr  reagents", " Glassware ", " ", None]
    result = with_category(
        make_df(spark, "at int, category_raw string", enumerate(raw_categories)),
        build_alias_table(spark),
    )
    assert [
        row[1:] for row in collect_tuples(result, "at", "category", "category_status")
    ] == [
        ("Odczynniki PCR", "mapped"),
        ("pcr  reagents", "unknown"),
        ("Glassware", "unknown"),
        (None, "blank"),
        (None, "blank"),
    ]


def test_unigrams_and_bigrams_match_reference(spark):
    texts = random_texts(
        [
            "a",
            "Żó",
            "-",
            "--",
            "_",
            " ",
            " | ",
            "5",
            "²",
            "e\N{COMBINING ACUTE ACCENT}",
            "🧪",
            "冷",
        ]
    )
    actual = evaluate(spark, texts, lambda raw: text.with_bigrams(text.words(raw)))
    assert {raw: sorted(terms) for raw, terms in actual.items()} == {
        raw: sorted(count_terms(raw).elements()) for raw in texts
    }


def test_long_hyphenated_word_is_one_token(spark):
    word = "-".join("a" * 50_000)
    assert evaluate(spark, [word], lambda raw: text.with_bigrams(text.words(raw))) == {
        word: [word]
    }


def test_keywords_fold_accents_but_not_other_letters(spark):
    cases = {
        "Żółć_PCR-2": ["zołc", "pcr", "2"],
        "Z\N{COMBINING DOT ABOVE}el İ ǣ": ["zel", "i", "æ"],
        "й ά ß": ["й", "ά", "ß"],
        "-": [],
        None: None,
    }
    assert evaluate(spark, cases, text.keywords) == cases


def test_form_decoding_matches_standard_library(spark):
    # Synthetic input with deliberately malformed escapes and byte sequences.
    texts = random_texts(
        [
            "%",
            "%4",
            "%zz",
            "+",
            "%2B",
            "%25",
            "a",
            "ł",
            "%C5",
            "%82",
            "%ed",
            "%A0",
            "%F0",
            "%9F",
            "%E2",
            "%-1",
        ]
    )
    assert evaluate(spark, texts, urls.form_decode) == {
        raw: unquote_plus(raw) for raw in texts
    }


def test_hybrid_scores_and_reasons(spark):
    signals = make_df(
        spark,
        "exact boolean, cosine double",
        [(True, 0.2), (False, 1.0), (False, 0.05), (False, -0.3)],
    )
    exact, cosine = col("exact"), col("cosine")
    code = scoring.reason_code(exact, cosine)
    result = signals.select(
        scoring.hybrid_score(exact, cosine),
        code,
        scoring.reason_sentence(code, lit("AB-1"), cosine),
    )
    scores, codes, sentences = zip(*(row.values() for row in rows(result)))
    assert scores == (1.0, 0.85, 0.0425, 0.0)
    assert codes == ("exact_sku", "semantic", "weak", "weak")
    assert "'AB-1'" in sentences[0] and "1.000" in sentences[1]
