"""Test license phrase matching and the template join against brute-force implementations."""

import random
import re
from fractions import Fraction

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, collect_by_doc_id, documents
from traitforge.llm.license_texts import PHRASES, TEMPLATES
from traitforge.llm.licenses import BLOCK_END, LicenseScan


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@pytest.fixture(scope="module")
def texts():
    """Generate license notices corrupted by randomly dropping and adding words."""
    rng = random.Random(4)
    word_pool = [word for t in TEMPLATES for word in t.text.split()]

    def generate_block():
        sampled_words = [
            word for word in rng.choice(TEMPLATES).text.split() if rng.random() > 0.18
        ]
        return " ".join(
            sampled_words + rng.choices(word_pool + ["other"] * 99, k=rng.randrange(8))
        )

    notices = [
        rng.choice([".\n", "\n\n", "\n"]).join(generate_block() for _ in range(3))
        for _ in range(150)
    ]
    return [
        *notices,
        *EDGE_CASE_TEXTS,
        "cc cc-BY by cc\n\nby",
        "MIT licenseé mit_license",
        "x " * 9 + "cc",
    ]


@pytest.mark.parametrize("containment", ["0.6", "0.8", "1"])
def test_containment_join_matches_brute_force(spark, texts, containment):
    expected = []
    for doc_id, text in enumerate(texts):
        for block_no, block in enumerate(re.split(BLOCK_END, text or "")):
            for template_no, template_words in enumerate(
                set(words(template.text)) for template in TEMPLATES
            ):
                score = Fraction(
                    len(template_words & set(words(block))), len(template_words)
                )
                if score >= Fraction(containment):
                    expected.append((doc_id, block_no, template_no, float(score)))
    scan = LicenseScan(
        documents(spark, enumerate(texts)), containment=float(containment)
    )
    matches_df = scan.block_matches().select(
        "doc_id", "block_no", "template_no", "containment"
    )
    assert sorted(map(tuple, matches_df.collect())) == expected and len(expected) > 30


def test_phrase_positions_match_python_reference(spark, texts):
    rows = collect_by_doc_id(LicenseScan(documents(spark, enumerate(texts))).summary())
    for doc_id, tokens in enumerate(map(words, texts)):
        matches = [
            (start, label)
            for start in range(len(tokens))
            for phrase, label in PHRASES.items()
            if tokens[start : start + len(phrase.split())] == phrase.split()
        ]
        row = rows[doc_id]
        starts = [start for start, _ in matches] or [None]
        assert (row.n_words, row.n_base) == (len(tokens), len(matches))
        assert (row.first_word, row.last_word) == (starts[0], starts[-1])
        assert row.base_labels == sorted({label for _, label in matches})
        assert set(row.base_labels) <= set(row.labels) and 0 <= row.score <= 1


def test_templates_add_labels_and_markers_distinguish_license_variants(spark):
    wrapped_notice = "Redistribution and use in source and\n * binary forms, with or without changes,\n"
    wrapped_notice += "are permitted provided that the terms are met"
    texts = ["Licensed under CC BY-NC 4.0.", wrapped_notice]
    rows = collect_by_doc_id(
        LicenseScan(
            documents(spark, enumerate([*texts, "Plain prose.", None]))
        ).summary()
    )
    assert [rows[i].labels for i in range(4)] == [
        ["cc-by", "cc-by-nc"],
        ["bsd"],
        [],
        [],
    ]
    assert [rows[i].score for i in range(4)] == [1, 16 / 19, 0, 0]


def test_selects_most_specific_license_per_block(spark):
    cc_by_nc_notice = "This work is licensed under a Creative Commons Attribution-NonCommercial License."
    lgpl_notice = (
        "This library is free software; you can redistribute it and/or modify it under the terms\n"
        "of the GNU Lesser General Public License as published by the Free Software Foundation."
    )
    combined_notice = f"{cc_by_nc_notice}\nThe figures are licensed under a Creative Commons Attribution License."
    rows = collect_by_doc_id(
        LicenseScan(
            documents(spark, enumerate([cc_by_nc_notice, lgpl_notice, combined_notice]))
        ).summary()
    )
    assert [rows[i].labels for i in range(3)] == [
        ["cc-by-nc"],
        ["lgpl"],
        ["cc-by", "cc-by-nc"],
    ]
