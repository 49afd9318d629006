"""Test periodic run detection against a brute-force search over all periods."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    get_executed_plan,
    generate_words,
    words,
)
from traitforge.llm.lyndon import lyndon_array, maximal_runs
from traitforge.llm.periodic import find_runs

# A small alphabet and repeated patterns produce nested and overlapping runs.
REPEAT_STRATEGY = st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 4))
SEQUENCE_STRATEGY = st.lists(REPEAT_STRATEGY, max_size=8).map(
    lambda repeats: [s for p, n in repeats for s in p * n]
)


def brute_force_runs(tokens, min_length=12):
    """Return (start, length, period) for each maximal run, using its smallest period."""
    codes = np.unique(tokens, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(tokens) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(np.r_[False, codes[:-period] == codes[period:], False])
        )
        spans = boundaries.reshape(-1, 2) + [0, period]
        for start, end in spans[
            np.diff(spans)[:, 0] >= max(min_length, 2 * period)
        ].tolist():
            period_by_span.setdefault((start, end - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda r: r[::2],
    )


def collapse_runs(tokens, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(tokens) if pos not in dropped_positions
    )


def generate_periodic_text(rng):
    patterns = (
        generate_words(rng, rng.randint(1, 9), rng.choice([2, 500]))
        for _ in range(rng.randint(1, 6))
    )
    repeated_words = [
        word for pattern in patterns for word in (pattern * 9)[: rng.randint(1, 30)]
    ]
    return "".join(
        word + rng.choice([" ", "\n", " \t"])
        for word in repeated_words * rng.randint(1, 3)
    )


@settings(max_examples=300, deadline=None)
@given(SEQUENCE_STRATEGY)
def test_lyndon_array_returns_distance_to_next_smaller_suffix(tokens):
    ends = [
        next(
            end
            for end in range(start + 1, len(tokens) + 1)
            if tokens[end:] < tokens[start:]
        )
        for start in range(len(tokens))
    ]
    assert lyndon_array(tokens) == [end - start for start, end in enumerate(ends)]


@settings(max_examples=300, deadline=None)
@given(SEQUENCE_STRATEGY, st.integers(2, 12))
def test_maximal_runs_match_brute_force(tokens, min_length):
    actual = maximal_runs(np.array(tokens, int), min_length)
    assert list(map(tuple, actual.tolist())) == brute_force_runs(tokens, min_length)


@pytest.mark.parametrize("min_length", [12, 5, 2])
def test_find_runs_matches_brute_force(spark, min_length):
    rng = random.Random(min_length)
    texts = [
        *EDGE_CASE_TEXTS,
        *["x " * 7] * 3,
        "x " * 12,
        "x X " * 6,
        "a b c d e f " * 2,
    ]
    texts += [generate_periodic_text(rng) for _ in range(150)]
    actual = collect_by_doc_id(
        find_runs(documents(spark, enumerate(texts)), min_length)
    )
    for doc_id, text in enumerate(texts):
        tokens, row = words(text), actual[doc_id]
        expected_runs = brute_force_runs(tokens, min_length)
        assert (row.n_words, list(map(tuple, row.runs))) == (len(tokens), expected_runs)
        assert row.collapsed == collapse_runs(tokens, expected_runs)


def test_long_texts_and_periods_are_searched_without_truncation(spark):
    pattern = " ".join(map(str, range(60_000)))
    texts = ["ha " * 200_000 + "end", f"start {pattern} {pattern} 0 1"]
    actual = collect_by_doc_id(find_runs(documents(spark, enumerate(texts))))
    assert (actual[0].runs, actual[0].collapsed) == ([(0, 200_000, 1)], "ha end")
    assert (actual[1].runs, actual[1].collapsed) == (
        [(1, 120_002, 60_000)],
        f"start {pattern}",
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    runs_df = find_runs(
        documents(spark, [(1, "a " * 12), (1, "a " * 12), (None, None)])
    )
    assert sorted(runs_df.collect(), key=lambda row: row.n_words) == [
        (None, 0, [], ""),
        *[(1, 12, [(0, 12, 1)], "a")] * 2,
    ]
    assert "Exchange" not in get_executed_plan(runs_df)
    assert find_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least two"):
        find_runs(runs_df, min_length=1)
