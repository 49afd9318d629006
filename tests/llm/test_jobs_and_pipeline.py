"""Test all jobs and stages on edge-case and empty inputs, and the pipeline on injected cases."""

import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
)
from tests.support import run_concurrently
from traitforge.llm import jobs
from traitforge.runtime import materialize, get_shared_folder
from traitforge.sources.store import load_table

NON_DOCUMENT_JOBS = jobs.forest_neighbours, jobs.spelling_variants
TEXT_JOBS = {job.__name__: job for job in jobs.JOBS if job not in NON_DOCUMENT_JOBS}
# Fake credential and email address, for testing only.
SECRET = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
ADDRESS = "jo@example.org"
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (None, "no id", None),
    (None, None, None),
    (20, f"token={SECRET} {ADDRESS}", None),
]


def write_input_dir(spark, rows, input_dir):
    docs = documents(spark, rows).withColumn("lang", F.col("source"))
    docs.write.parquet(f"{input_dir}/documents.parquet")
    return str(input_dir)


def run_text_jobs(spark, rows, input_dir):
    input_dir = write_input_dir(spark, rows, input_dir)
    return run_concurrently(
        {
            name: lambda job=job: job(spark, input_dir).collect()
            for name, job in TEXT_JOBS.items()
        }
    )


@pytest.fixture(scope="module")
def on_odd_rows(spark, tmp_path_factory):
    return run_text_jobs(
        spark, EDGE_CASE_ROWS, tmp_path_factory.mktemp("odd_documents")
    )


@pytest.fixture(scope="module")
def on_no_rows(spark, tmp_path_factory):
    return run_text_jobs(spark, [], tmp_path_factory.mktemp("no_documents"))


@pytest.mark.parametrize("name", TEXT_JOBS)
def test_job_output_covers_every_input_row(on_odd_rows, on_no_rows, name):
    ids = [row[0] for row in EDGE_CASE_ROWS]
    expected = Counter(set(ids) - {None} if name == "jaccard_join" else ids)
    assert Counter(row.doc_id for row in on_odd_rows[name].result()) == expected
    assert on_no_rows[name].result() == []


def test_span_reports_include_base_span_counts_and_digests(on_odd_rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    secret_report, pii_report = (
        {row.doc_id: row[1:] for row in on_odd_rows[name].result()}
        for name in ("secret_spans", "personal_data_spans")
    )
    base_spans = "assign:0:38,hex:6:38"
    assert secret_report[20] == (
        1,
        0,
        1,
        sha256_hex(base_spans),
        f"{base_spans},key:6:38",
    )
    assert pii_report[20] == (1, 0, 0, 0, sha256_hex("email:39:53"), "email:39:53")
    assert secret_report[0] == (0, 0, 0, sha256_hex(""), "")


def test_each_stage_handles_injected_cases(spark):
    rng = random.Random(17)
    clean_rows = [
        (i, " ".join(generate_words(rng, 150)), f"source {i % 3}") for i in range(30)
    ]
    injected_rows = [
        (100, clean_rows[0][1]),
        (101, clean_rows[1][1] + " and more"),
        (102, "buy now " * 50),
        (103, " ".join(generate_words(rng, 40)) + f" token={SECRET}"),
        (None, " ".join(generate_words(rng, 40)), None),
        clean_rows[2],
    ]
    docs = documents(
        spark, [*clean_rows, *injected_rows, *enumerate(EDGE_CASE_TEXTS, 200)]
    )
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "unused")))
    _, filtered_df, deduplicated_df, masked_df, mixed_df, encoded_df = stage_dfs

    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    assert {row.doc_id for row in filtered_df.collect()} == {
        *range(30),
        100,
        101,
        103,
        None,
    }
    before = collect_by_doc_id(deduplicated_df)
    after = collect_by_doc_id(masked_df)
    assert set(before) == set(after) == {*range(30), 103, None}
    assert [i for i in before if before[i] != after[i]] == [
        103
    ] and SECRET not in after[103].text
    source_counts = Counter(row.source for row in mixed_df.collect())
    assert (
        source_counts["source 0"]
        > source_counts["source 1"]
        > source_counts["source 2"]
        > 0
    )
    digests = [
        (r.doc_id, hashlib.sha256(r.text.encode()).hexdigest())
        for r in mixed_df.collect()
    ]
    assert Counter(
        (r.doc_id, r.decoded_sha256) for r in encoded_df.collect()
    ) == Counter(digests)


def test_each_stage_handles_edge_cases_in_isolation(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (21, " ".join(generate_words(random.Random(3), 30_000, 10**6))),
        ],
    )
    id_counts = Counter(row.doc_id for row in docs.collect())
    futures = run_concurrently(
        {
            name: lambda stage=stage: stage(spark, docs, "unused").collect()
            for name, stage in corpus_pipeline.STAGES
        }
    )
    filtered, deduplicated, masked, mixed, encoded = (
        future.result() for future in futures.values()
    )
    assert all(
        list(rows[0].asDict()) == docs.columns
        for rows in (filtered, deduplicated, masked, mixed)
    )
    assert [row.doc_id for row in filtered] == [21]
    assert Counter(row.doc_id for row in deduplicated) == id_counts - Counter([3])
    assert (
        Counter(row.doc_id for row in masked)
        == Counter(row.doc_id for row in encoded)
        == id_counts
    )
    assert all(
        n <= 3 * id_counts[doc_id]
        for doc_id, n in Counter(row.doc_id for row in mixed).items()
    )
    assert {row.doc_id for row in encoded if not row.ids} == {0, 1, None}


def test_pipeline_saves_ledger_and_cleans_up_intermediate_tables(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        *enumerate(" ".join(generate_words(rng, 50)) for _ in range(9)),
        (9, "too short"),
    ]
    input_dir = write_input_dir(spark, rows, tmp_path)
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_tables = set(shared_dir.glob("table-*"))
    assert corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out").count() == 9
    assert len(set(shared_dir.glob("table-*")) - existing_tables) == 2
    ledger = collect_by_doc_id(load_table(spark, f"{tmp_path}/out/ledger"))
    assert [doc_id for doc_id, entry in ledger.items() if entry.failure_bits] == [9]
    rerun_df = jobs.quality_rules(spark, input_dir, f"{tmp_path}/out", policy_version=1)
    assert (
        all("ledger" in file for file in rerun_df.inputFiles())
        and rerun_df.filter("kept").count() == 9
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_dir(spark, [], tmp_path)).collect() == []
    )
