"""Test the byte network's forward pass, gradients and held-out language identification accuracy."""

import random
import zlib
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    get_executed_plan,
)
from tests.support import read_records
from traitforge.llm import jobs, languages
from traitforge.llm.byte_network import PADDING, ByteNetwork, NetworkConfig
from traitforge.llm.languages import LanguageModel

SMALL_NETWORK_CONFIG = NetworkConfig(window=24, n_filters=6, steps_per_class=50)
# Two of the synthetic languages share an alphabet, so only letter order distinguishes them.
SYLLABLES = {
    "ka": ["ka", "lo", "mi"],
    "ko": ["ko", "li", "ma"],
    "漢": ["漢字", "語", "言"],
}


def generate_text(rng, language, n_words=30):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


def labelled(spark, rows, n_files=3):
    return documents(spark, rows, n_files).withColumn("lang", F.col("source"))


def generate_corpus(rng, doc_counts):
    labels = [language for language, count in doc_counts.items() for _ in range(count)]
    return [
        (doc_id, generate_text(rng, label), label)
        for doc_id, label in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_corpus(random.Random(0), {"ka": 200, "ko": 20, "漢": 3})
    rows += [
        (None, "kalomi", "ka"),
        (-1, "unlabelled", None),
        (-2, None, "x"),
        (-3, "123", "y"),
    ]
    return LanguageModel.fit(labelled(spark, rows), design=SMALL_NETWORK_CONFIG)


@pytest.fixture
def network():
    initial = ByteNetwork.untrained(
        3, NetworkConfig(window=8, n_filters=2), np.random.default_rng(0)
    )
    *filters, weights, biases = (
        10 * param.astype(float) for param in initial.parameters
    )
    return ByteNetwork(initial.window, filters, weights, biases)


def test_batched_windows_match_naive_convolution(network):
    text = "a wïndow and a half".encode()
    windows = network.cut(
        np.frombuffer(text, np.uint8), np.array([0, 8, 16]), len(text)
    )
    symbols = [*text, *[PADDING] * 20]
    for start, actual in zip((0, 8, 16), network.probabilities(windows), strict=True):
        pooled = [
            max(
                0,
                *(
                    sum(t[s, f] for t, s in zip(kernel, symbols[start + p :]))
                    for p in range(8)
                ),
            )
            for kernel in network.filters
            for f in range(2)
        ]
        exp_logits = np.exp(pooled @ network.weights + network.biases)
        assert actual == pytest.approx(exp_logits / exp_logits.sum())


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    windows = rng.integers(6, size=(12, 9))
    labels = rng.integers(3, size=9)

    def compute_loss():
        return -np.log(network.probabilities(windows)[range(9), labels]).mean()

    for param, gradient in zip(network.parameters, network.gradients(windows, labels)):
        loss_before = compute_loss()
        step = 1e-7 * rng.normal(size=param.shape)
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = generate_corpus(random.Random(1), dict.fromkeys(SYLLABLES, 20))
    predictions_df = model.identify(documents(spark, rows))
    predictions = collect_by_doc_id(predictions_df)
    assert model.languages == list(SYLLABLES) and "Exchange" not in get_executed_plan(
        predictions_df
    )
    assert all(
        predictions[i].lang_pred == label and 0.8 < predictions[i].score <= 1
        for i, _, label in rows
    )


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 'ka', 40_000)} {generate_text(rng, 'ko', 120_000)}"
    (row,) = model.identify(documents(spark, [(1, text)])).collect()
    assert (row.lang_pred, row.score) == ("ko", pytest.approx(0.75, abs=0.02))


def test_edge_case_predictions_depend_only_on_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15 😀"]
    rows = [*enumerate(texts * 2), (None, "kalomi"), (None, "kalomi")]
    actual = model.identify(documents(spark, rows)).collect()
    predictions = {row.doc_id: row[1:] for row in actual}
    assert len(actual) == len(rows)
    for doc_id, text in enumerate(texts):
        assert predictions[doc_id] == predictions[doc_id + len(texts)]
        assert (predictions[doc_id] == ("und", 0)) == (
            not any(map(str.isalpha, text or ""))
        )
    assert model.identify(documents(spark, [])).collect() == []


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(labelled(spark, []))
    assert empty_model.identify(documents(spark, [(1, "text")])).collect() == [
        (1, "und", 0)
    ]


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = generate_corpus(random.Random(3), {"ka": 500, "ko": 40, "漢": 2})
    rows += [(-1, "kalomi " * 9000, "ka")] * 200
    input_dfs = labelled(spark, rows), labelled(spark, rows[::-1], n_files=5)
    sample, repartitioned_sample = (
        languages._sample_training_texts(docs, 30, seed=1) for docs in input_dfs
    )
    assert (
        sample == repartitioned_sample
        and [language for language, _ in sample]
        == ["ka"] * 10 + ["ko"] * 10 + ["漢"] * 2
    )
    assert max(len(excerpt) for _, excerpt in sample) <= languages.EXCERPT_BYTES
    with pytest.raises(ValueError, match="too few"):
        LanguageModel.fit(input_dfs[0], max_texts=2)


def test_job_is_accurate_on_held_out_documents(
    spark, medium_dir, tmp_path, monkeypatch
):
    train_ids, original_fit = set(), LanguageModel.fit

    def spy_fit(docs, max_texts):
        train_ids.update(row.doc_id for row in docs.select("doc_id").collect())
        return original_fit(docs, max_texts)

    monkeypatch.setattr(LanguageModel, "fit", spy_fit)
    predictions = collect_by_doc_id(
        jobs.language_labels(spark, medium_dir, str(tmp_path))
    )
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_records(medium_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {
        doc_id for doc_id, row in predictions.items() if row.held_out
    } == held_out_ids
    assert train_ids == set(labels) - held_out_ids
    assert (
        fmean(
            predictions[doc_id].lang_pred == labels[doc_id] for doc_id in held_out_ids
        )
        > 0.95
    )

    monkeypatch.setattr(LanguageModel, "fit", None)
    assert (
        collect_by_doc_id(jobs.language_labels(spark, medium_dir, str(tmp_path)))
        == predictions
    )


def test_duplicate_rows_do_not_change_training_sample(spark):
    rows = generate_corpus(random.Random(5), {"ka": 40, "ko": 1})
    baseline, with_duplicates = (
        languages._sample_training_texts(
            labelled(spark, input_rows), max_texts=20, seed=1
        )
        for input_rows in (rows, rows + [rows[0], rows[-1]] * 5000)
    )
    assert with_duplicates == baseline and [language for language, _ in baseline] == [
        "ka"
    ] * 10 + ["ko"]
