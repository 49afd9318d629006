"""Tests for shard balance, row positions, rebalancing and output files."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
)
from traitforge.llm import jobs
from traitforge.llm.sharding import Sharding, SlotMap


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    distinct = [
        " ".join(generate_words(rng, rng.randrange(20, 90))) for _ in range(2000)
    ]
    return [*distinct, *distinct[1:50], *[distinct[0]] * 1000, *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def docs(strained, texts):
    return documents(strained, enumerate(texts))


def assert_balanced(rows, n_shards):
    shard_sizes = Counter()
    for row in rows.values():
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(n_shards))
    assert max(shard_sizes.values()) < 1.02 * shard_sizes.total() / n_shards


def test_shards_are_balanced_with_skewed_input(docs, texts):
    rows = collect_by_doc_id(Sharding(docs, 16).placement())
    assert_balanced(rows, 16)
    positions_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for doc_id, text in enumerate(texts):
        row, content = rows[doc_id], (text or "").encode()
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))
        positions_by_shard[row.shard].append(row.position)
        shards_by_text[text].add(row.shard)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[0]
    ]


def test_only_the_hot_text_in_a_slot_is_split_across_shards(spark, texts):
    all_texts = [*texts, *texts[1:2000]]
    placements = collect_by_doc_id(
        Sharding(
            documents(spark, enumerate(all_texts)), 16, SlotMap.blank(256)
        ).placement()
    )
    shards_by_text = defaultdict(set)
    for doc_id, text in enumerate(all_texts):
        shards_by_text[text].add(placements[doc_id].shard)
        assert placements[doc_id].is_scattered == (text == texts[0])
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[0]
    ]


def test_duplicate_texts_are_colocated_when_splitting_cannot_improve_balance(spark):
    rows = collect_by_doc_id(
        Sharding(documents(spark, enumerate("abcd" * 2)), 16).placement()
    )
    assert all(
        rows[n].shard == rows[n + 4].shard and not rows[n].is_scattered
        for n in range(4)
    )


def test_duplicate_rows_are_balanced_in_placement_and_output_files(
    spark, texts, tmp_path
):
    sharding = Sharding(
        documents(spark, [*enumerate(texts[:2000]), *[(7, texts[7])] * 2000]), 16
    )
    rows = sharding.placement().collect()
    assert_balanced(dict(enumerate(rows)), 16)
    written_rows = (
        sharding.write(str(tmp_path)).read().select("doc_id", "shard_").collect()
    )
    assert Counter(written_rows) == Counter((row.doc_id, row.shard) for row in rows)


def test_adding_a_shard_moves_records_only_to_the_new_shard(docs):
    initial = Sharding(docs, 8)
    expanded = Sharding(docs, 9, initial.slot_map)
    before = collect_by_doc_id(initial.placement())
    after = collect_by_doc_id(expanded.placement())
    assert_balanced(after, 9)
    assert {row.shard for i, row in after.items() if row.shard != before[i].shard} == {
        8
    }
    assert (initial.slot_map.version, expanded.slot_map.version) == (1, 2)


def test_rebalancing_moves_slots_only_from_removed_or_overloaded_shards():
    sizes = random.Random(6).choices(range(1, 100), k=1024)
    initial = SlotMap.blank(1024).rebalanced(sizes, 8)
    assert initial.rebalanced(sizes, 8).moves_since(initial) == {}
    assert {
        old for old, _ in initial.rebalanced(sizes, 7).moves_since(initial).values()
    } == {7}
    skewed_sizes = [
        size * (2 if shard == 3 else 1) for size, shard in zip(sizes, initial.shards)
    ]
    assert {
        old
        for old, _ in initial.rebalanced(skewed_sizes, 8).moves_since(initial).values()
    } == {3}


def test_rows_are_written_in_position_order(docs, tmp_path):
    sharding = Sharding(docs.drop("shard"), 4)
    sharding.write(str(tmp_path))
    rows = sorted(
        sharding.placement().collect(), key=lambda row: (row.shard, row.position)
    )
    files = sorted(Path(tmp_path).glob("v00001/rows/shard=*/*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written_ids == [row.doc_id for row in rows]


def test_job_reuses_saved_slot_map(spark, small_dir, tmp_path):
    output_dir = str(tmp_path)
    first, second = (
        collect_by_doc_id(jobs.slot_sharding(spark, small_dir, output_dir, 4))
        for _ in range(2)
    )
    assert all(
        row.shard == first[i].shard and row.map_version == 2
        for i, row in second.items()
    )
