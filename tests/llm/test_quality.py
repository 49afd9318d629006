"""Tests for quality metrics against a Python reference, and for bitmask policies and ablations."""

import random
import unicodedata
from collections import Counter
from dataclasses import replace

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    get_executed_plan,
    generate_words,
    words,
)
from tests.support import read_records
from traitforge.llm import jobs, quality

CLEAN_WORDS = generate_words(random.Random(2), 120)
# Synthetic low-quality texts, keyed by the rule each one should fail.
LOW_QUALITY_TEXTS = {
    "too_few_words": " ".join(CLEAN_WORDS[:9]),
    "repeated_passages": " ".join(CLEAN_WORDS + CLEAN_WORDS[:20]),
    "many_symbols": "## ".join(CLEAN_WORDS),
    "shouting": " ".join(CLEAN_WORDS).upper(),
    "stuttering": " ".join(word for word in CLEAN_WORDS for _ in range(2)),
    "repeated_lines": " ".join(CLEAN_WORDS) + "\nmenu\nmenu\nmenu",
    "few_letters": " ".join(map(str, range(100, 130))),
    "odd_word_length": " ".join(word * 9 for word in CLEAN_WORDS),
}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    fragments = ["a", "b", "B#", "é", " ", " ", " ", "\n", "\r\n", "\t"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150)
    ]
    repetitive_texts = [
        " ".join(rng.choices("xy", k=rng.randrange(25))) for _ in range(100)
    ]
    long_text = " ".join(generate_words(rng, 60_000, vocabulary=12))
    two_warnings_text = " ".join(str(7**power) for power in range(40, 60))
    return [
        *LOW_QUALITY_TEXTS.values(),
        " ".join(CLEAN_WORDS),
        two_warnings_text,
        *EDGE_CASE_TEXTS,
        *random_texts,
        *repetitive_texts,
        long_text,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return documents(spark, enumerate(texts))


@pytest.fixture(scope="module")
def ledger(spark, docs):
    return spark.createDataFrame(quality.build_rule_ledger(docs).toArrow())


def compute_expected_metrics(text):
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    categories = list(map(unicodedata.category, text))
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_letters": sum(category[0] in "LM" for category in categories),
        "n_capitals": categories.count("Lu"),
        "n_stutters": sum(a == b for a, b in zip(tokens, tokens[1:])),
    }


def test_metrics_match_python_reference(ledger, texts):
    rows = collect_by_doc_id(ledger)
    for doc_id, text in enumerate(texts):
        expected = compute_expected_metrics(text or "")
        assert {name: rows[doc_id][name] for name in expected} == expected


def test_each_rule_sets_its_own_bit(ledger):
    rows = collect_by_doc_id(quality.apply_policy(ledger))
    for doc_id, rule in enumerate(LOW_QUALITY_TEXTS):
        assert rows[doc_id].failure_bits == quality.rule_mask([rule]), rule
        assert rows[doc_id].kept == (rule in quality.STANDARD_POLICY.warnings)
    clean_row, two_warnings_row, null_row = (
        rows[len(LOW_QUALITY_TEXTS) + i] for i in range(3)
    )
    assert clean_row.failure_bits == 0 and clean_row.kept
    assert not two_warnings_row.kept and not null_row.kept
    assert collect_by_doc_id(quality.apply_policy(ledger, quality.BASE_POLICY))[
        two_warnings_row.doc_id
    ].kept


def test_ablations_match_policy_with_rule_removed(ledger):
    def count_kept(policy):
        return quality.apply_policy(ledger, policy).filter("kept").count()

    policy = quality.STANDARD_POLICY
    failure_masks = [row.failure_bits for row in ledger.collect()]
    for row in quality.compute_ablations(ledger).collect():
        fatal, warnings = (
            set(rules) - {row.rule} for rules in (policy.fatal, policy.warnings)
        )
        ablated_policy = replace(policy, fatal=fatal, warnings=warnings)
        failed = [
            bits for bits in failure_masks if bits & quality.rule_mask([row.rule])
        ]
        assert (row.n_failed, row.n_regained) == (
            len(failed),
            count_kept(ablated_policy) - count_kept(policy),
        )
        assert all(bits & row.always_with == row.always_with for bits in failed)
        assert all(bits | row.ever_with == row.ever_with for bits in failed)


def test_filter_matches_ledger_without_shuffle_or_python_udfs(docs, ledger):
    filtered_df = quality.filter_by_policy(docs)
    assert set(collect_by_doc_id(filtered_df)) == set(
        collect_by_doc_id(quality.apply_policy(ledger).filter("kept"))
    )
    assert filtered_df.columns == docs.columns
    assert not any(
        operator in get_executed_plan(filtered_df)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_filter_decisions_match_held_out_labels(spark, medium_dir):
    rows = collect_by_doc_id(jobs.quality_rules(spark, medium_dir))
    labels = [
        row
        for row in read_records(medium_dir, "labels")
        if not rows[row["doc_id"]].base_failed
    ]
    misclassified = [
        row for row in labels if rows[row["doc_id"]].kept != row["quality"]
    ]
    assert len(misclassified) <= 0.005 * len(labels)
