"""Test water-filling targets against exact fractions, and check the sampled repeat counts."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, words
from traitforge.llm.mixing import Mixture, MixConfig

MIX_CONFIG = MixConfig((5, 2, 1))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    counts = {"B": 2, "a": 300, "": 12, "é": 30, "￿": 45, "😀": 9, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    generated_rows = [
        (i, " ".join(generate_words(rng, rng.randrange(60))), s)
        for i, s in enumerate(sources)
    ]
    edge_case_rows = [(1000 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *generated_rows,
        *edge_case_rows,
        generated_rows[20],
        (None, "no id here", "é"),
        (2000, None, "wordless"),
    ]


def compute_expected_targets(sizes, weights, budget, max_epochs):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        level = Fraction(budget - sum(targets.values())) / sum(
            weights[s] for s in uncapped
        )
        over_cap = {s for s in uncapped if level * weights[s] > max_epochs * sizes[s]}
        if not over_cap:
            return targets | {s: level * weights[s] for s in uncapped}
        targets |= {s: max_epochs * sizes[s] for s in over_cap}
        uncapped -= over_cap
    return targets


def test_sources_meet_water_filling_targets(strained, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle((5, 2, 1))))
    targets = compute_expected_targets(sizes, weights, sizes.total(), 3)
    assert sum(targets[s] == 3 * sizes[s] for s in sizes) >= 3

    mixture = Mixture(documents(strained, rows), MIX_CONFIG)
    ledger = mixture.ledger().collect()
    assert Counter((r.doc_id, r.size) for r in ledger) == Counter(
        (doc_id, len(words(text))) for doc_id, text, _ in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in ledger if row.source == source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert (
            abs(sum(r.taken for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2 + 1e-9
        )
        assert max(r.repeats for r in source_rows) <= min(
            3, min(r.repeats for r in source_rows) + 1
        )

    mixed_df = mixture.documents()
    assert mixed_df.columns == documents(strained, []).columns
    expected_counts = Counter(row.doc_id for row in ledger for _ in range(row.repeats))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_sample_depends_on_seed_but_not_partitioning(spark, rows):
    def sample(n_files, seed):
        mixture = Mixture(
            documents(spark, rows, n_files), MixConfig((5, 2, 1), seed=seed)
        )
        return Counter(mixture.ledger().collect())

    assert sample(1, seed=0) == sample(5, seed=0) != sample(5, seed=1)


def test_named_weights_with_infeasible_budget(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c", None), (3, "d e f", "unlisted")])
    ledger = Mixture(
        docs, MixConfig({"x": 1, None: 4}, budget=10, max_epochs=2)
    ).ledger()
    assert dict(ledger.select("doc_id", "taken").collect()) == {1: 4, 2: 2, 3: 0}


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig((1, -1))
