"""Tests that compare column functions with pure Python reference implementations."""

import csv
import io
import math
import random
from collections import Counter

import pytest
from hypothesis import settings
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from traitforge.functions import arrays, geohash, text, times, values
from traitforge.runtime import create_small_table


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = create_small_table(spark, enumerate(inputs), f"n int, x {data_type}")
    return [
        result for _, result in sorted(df.select("n", column_fn(F.col("x"))).collect())
    ]


def decode_geohash_by_bisection(code):
    bounds = [[-180.0, 180.0], [-90.0, 90.0]]
    bits = "".join(f"{geohash.ALPHABET.index(char):05b}" for char in code)
    for index, bit in enumerate(bits):
        interval = bounds[index % 2]
        interval[bit == "0"] = sum(interval) / 2
    return [sum(bounds[1]) / 2, sum(bounds[0]) / 2]


def position(code):
    return F.array(geohash.latitude(code), geohash.longitude(code))


def test_geohash_centres_are_exact_at_every_precision(spark):
    rng = random.Random(0)
    codes = ["".join(rng.choices(geohash.ALPHABET, k=1 + n % 12)) for n in range(600)]
    codes += ["z" * 12, "0" * 12, "ezs42"]
    actual = evaluate(spark, position, codes)
    assert actual == [decode_geohash_by_bisection(code) for code in codes]
    assert actual[-1] == pytest.approx([42.604980, -5.603027], abs=1e-6)


def test_invalid_geohash_decodes_to_null(spark):
    codes = ["", None, "EZS42", "a", "ezs4 ", "ezs\n", "0" * 13, "é"]
    assert evaluate(spark, position, codes) == [[None, None]] * len(codes)


def test_hour_of_day_and_day_part(spark):
    time_strings = [
        "0:",
        "07:00",
        "23:59:59",
        "24:00:00",
        "123:00",
        " 1:00",
        "٣:00",
        "12",
        "",
        None,
    ]
    assert evaluate(spark, times.hour_of_day, time_strings) == [0, 7, 23, *[None] * 7]
    hours = [23, 0, 6, 7, 11, 12, 13, 14, 17, 18, 22, 24, -1, None]
    expected_parts = [0, 0, 0, 1, 1, 3, 3, 4, 4, 5, 5, None, None, None]
    assert evaluate(spark, times.day_part, hours, "int") == expected_parts


def test_app_list_tokenization_splitting_and_field_count(spark):
    app_lists = ["A1#a1##x#my.app-é_2#", "", None]
    assert evaluate(spark, text.word_tokens, app_lists) == [
        ["a1", "a1", "my", "app", "é_2"],
        [],
        [],
    ]
    split_apps = evaluate(
        spark, lambda apps: text.split_non_empty(apps, "#"), app_lists
    )
    assert split_apps == [["A1", "a1", "x", "my.app-é_2"], [], []]
    assert evaluate(spark, lambda apps: text.count_fields(apps, "."), app_lists) == [
        2,
        1,
        None,
    ]


def test_replaces_rare_missing_and_non_finite_values(spark):
    collapsed = evaluate(
        spark, lambda x: values.collapse_rare(x, ["7"]), [7, 8, None], "int"
    )
    assert collapsed == ["7", values.OTHER_CATEGORY, values.OTHER_CATEGORY]
    cleaned = evaluate(spark, values.finite, [1.5, math.nan, -math.inf, None], "double")
    assert cleaned == [1.5, None, None, None]


def test_tally_and_count_vector(spark):
    rng = random.Random(0)
    inputs = [rng.choices(range(6), k=rng.randrange(9)) for _ in range(50)]
    item_counts = evaluate(spark, arrays.tally, inputs, "array<int>")
    assert item_counts == [sorted(Counter(items).items()) for items in inputs]
    dense_vectors = evaluate(
        spark,
        lambda x: vector_to_array(arrays.count_vector(x, 6)),
        inputs,
        "array<int>",
    )
    assert dense_vectors == [
        [items.count(index) for index in range(6)] for items in inputs
    ]


def test_padding_keeps_the_last_items(spark):
    inputs = [[], [1], [1, 2, 3]]
    padded = evaluate(
        spark, lambda x: arrays.pad_left(x, 2, F.lit(0)), inputs, "array<int>"
    )
    assert padded == [[0, 0], [0, 1], [2, 3]]
    assert evaluate(spark, lambda x: arrays.last_items(x, 2), inputs, "array<int>") == [
        [],
        [1],
        [2, 3],
    ]


def test_class_scores_are_numerically_stable(spark):
    margins = [[-5000.0, -5000.0, -math.inf], [800.0, 0.0, 800.0]]
    assert evaluate(spark, arrays.softmax, margins, "array<double>") == [
        [0.5, 0.5, 0],
        [0.5, 0, 0.5],
    ]
    probabilities = evaluate(spark, arrays.sigmoid_shares, margins, "array<double>")
    assert probabilities == [[0.5, 0.5, 0], pytest.approx([0.4, 0.2, 0.4])]
    scores = [[0.1, 0.3, 0.1 + 0.2], [0.2, 0.1, 0.7]]
    assert evaluate(spark, arrays.argmax, scores, "array<double>") == [2, 3]
