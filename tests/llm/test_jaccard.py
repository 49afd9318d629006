"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_words,
    words,
)
from traitforge.llm import jaccard, jobs, shingles
from traitforge.llm.batches import lengths_to_offsets
from traitforge.llm.jaccard import JaccardJoin
from traitforge.llm.skip_index import SkipIndex


def build_shingle_sets(rows, width):
    sets = {}
    for doc_id, text in rows:
        tokens = words(ascii_lower(text))
        doc_shingles = {
            tuple(tokens[i : i + width]) for i in range(max(1, len(tokens) - width + 1))
        } - {()}
        sets[doc_id] = sets.get(doc_id, set()) | doc_shingles
    sets.pop(None, None)
    return sets


def brute_force_jaccard_join(rows, width, threshold):
    """Return (doc_id, n_shingles, component_id, n_links) for each document."""
    sets = build_shingle_sets(rows, width)
    component_ids, n_links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            if min_id != max_id:
                component_ids = {
                    i: min_id if old_id == max_id else old_id
                    for i, old_id in component_ids.items()
                }
    return sorted((i, len(sets[i]), component_ids[i], n_links[i]) for i in sets)


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), vocabulary=3
        )
    return edited


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    shared_prefix = generate_words(rng, 60)
    frequent_text = generate_words(rng, 150)
    texts = []
    for _ in range(30):
        original = generate_words(rng, rng.randrange(5, 200))
        texts += [
            apply_random_edits(rng, original, rng.randrange(5))
            for _ in range(rng.randrange(1, 6))
        ]
    texts += [
        apply_random_edits(rng, frequent_text, rng.randrange(6)) for _ in range(150)
    ]
    texts += [shared_prefix + generate_words(rng, rng.randrange(30)) for _ in range(60)]
    chain = generate_words(rng, 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 9)]
    # Sharing 8 of 10 shingles is exactly at the threshold; 7 of 9 is just below it.
    at_threshold = generate_words(rng, 14)
    below_threshold = generate_words(rng, 13)
    long_text = generate_words(rng, 20_000)
    texts += [
        at_threshold,
        at_threshold[:12],
        below_threshold,
        below_threshold[:11],
        long_text,
        apply_random_edits(rng, long_text, 50),
        *[generate_words(rng, 30)] * 200,
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Ä b",
        "ä b",
        "a  B\n",
        "b a",
    ]
    ids = rng.sample(range(-(2**62), 2**62 - 1), len(texts))
    return [
        *zip(ids, texts),
        (None, "one"),
        (7, "a b"),
        (8, texts[0]),
        (8, texts[0]),
        (8, "extra"),
    ]


@pytest.fixture(scope="module")
def join(strained, rows):
    """Yield a join with groups that exceed cell capacity, hot shingles and several tasks per cell."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jaccard, "CELL_LOAD", 4000)
        patch.setattr(jaccard, "VISITOR_LOAD", 9000)
        patch.setattr(jaccard, "CELLS_PER_SALT", 2)
        patch.setattr(shingles, "HOT_ABOVE", 40)
        patch.setattr(shingles, "MAX_HOT_SHINGLES", 100)
        yield JaccardJoin(documents(strained, rows))


@pytest.fixture(scope="module")
def expected(rows):
    return brute_force_jaccard_join(rows, 5, Fraction(4, 5))


def test_links_match_brute_force(join, expected):
    assert sorted(map(tuple, join.links().collect())) == expected


def test_groups_match_connected_components_with_valid_partners(join, rows, expected):
    actual = sorted(join.groups().collect())
    sets = build_shingle_sets(rows, 5)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.partner_id is None for row in actual] == [
        row[3] == 0 for row in expected
    ]
    for doc_id, partner_id in (
        (r.doc_id, r.partner_id) for r in actual if r.partner_id is not None
    ):
        assert doc_id != partner_id
        assert 5 * len(sets[doc_id] & sets[partner_id]) >= 4 * len(
            sets[doc_id] | sets[partner_id]
        )


def test_job_reports_link_counts_and_partner_ids(spark, tmp_path):
    # Texts with 3 unique words match each other; those with 8 match only the original.
    original = [f"w{n}" for n in range(40)]
    suffixes = [
        [f"{i}x{n}" for n in range(size)]
        for i, size in enumerate([0, 3, 3, 3, 8, 8, 30])
    ]
    rows = [(i, " ".join(original + suffix)) for i, suffix in enumerate(suffixes)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(jobs.jaccard_join(spark, str(tmp_path)).collect())
    assert [(*row[:3], row.n_links) for row in actual] == brute_force_jaccard_join(
        rows, 5, Fraction(4, 5)
    )
    valid_partners = [
        {1, 2, 3, 4, 5},
        {0, 2, 3},
        {0, 1, 3},
        {0, 1, 2},
        {0},
        {0},
        {None},
    ]
    assert all(row.partner_id in valid_partners[row.doc_id] for row in actual)


def test_deduplication_keeps_one_document_per_component(spark, rows, expected):
    docs = documents(spark, rows)
    component_ids = {component_id for _, _, component_id, _ in expected}
    deduplicated_df = JaccardJoin(docs).deduplicated()
    assert deduplicated_df.columns == docs.columns
    expected_rows = {row for row in rows if row[0] is None or row[0] in component_ids}
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == sorted(
        expected_rows, key=repr
    )


def test_custom_shingle_width_and_threshold(spark):
    rng = random.Random(13)
    rows = [
        (i, " ".join(generate_words(rng, rng.randrange(12), vocabulary=4)))
        for i in range(200)
    ]
    links_df = JaccardJoin(documents(spark, rows), width=2, threshold=0.7).links()
    assert sorted(map(tuple, links_df.collect())) == brute_force_jaccard_join(
        rows, 2, Fraction(7, 10)
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (1, 5, 8, 10)]
)
def test_skip_index_is_exact_with_skipping_and_derived_results(threshold):
    rng, sets = random.Random(14), []
    for _ in range(40):
        base = set(rng.sample(range(80), rng.randrange(1, 60)))
        variants = (
            base ^ set(rng.sample(range(80), rng.randrange(8))) for _ in range(8)
        )
        sets += [variant for variant in variants if variant]
    sizes = np.array([len(token_set) + rng.randrange(3) for token_set in sets])
    tokens = [np.array(sorted(token_set)) for token_set in sets]
    offsets = lengths_to_offsets(np.array(list(map(len, sets))))
    index = SkipIndex(sizes, offsets, np.concatenate(tokens), 80, threshold)
    for row, token_set in enumerate(sets):
        overlaps = enumerate(len(token_set & other) for other in sets)
        expected_links = [
            i for i, n in overlaps if n >= threshold * int(sizes[row] + sizes[i] - n)
        ]
        assert index.links(tokens[row], int(sizes[row])).tolist() == expected_links
    assert index.n_derived > 0 and index.n_probed > 0
    # A low threshold leaves little slack and prunes few positions.
    assert threshold < 0.5 or index.n_derived > index.n_probed and index.n_skipped > 0
