"""Tests for BPE ids against tiktoken, and unigram counts against SentencePiece and brute force."""

import hashlib
import random
import struct
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from traitforge.llm import bpe, token_counts, word_shuffle
from traitforge.llm.jobs import SENTENCEPIECE_MODEL_FILE, RANKS_FILE
from traitforge.llm.token_counts import (
    PrefixTrie,
    UnigramModel,
    count_tokens,
    pre_tokens,
)
from traitforge.llm.word_shuffle import resolve_tokenizer_file
from traitforge.runtime import materialize

RANKS = bpe.read_ranks(resolve_tokenizer_file(RANKS_FILE))
TIKTOKEN = tiktoken.Encoding(
    "multi", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    fragments = [*"ab é漢😀\n\t'sdll12.,-\r 　\x1f\x85٣Ⅷ", "  ", " the"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(200)
    ]
    long_text = " ".join(generate_words(rng, 150_000, vocabulary=30_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        long_text,
        "<|endoftext|> isn't special, I'M told",
        " " * 999,
    ]
    return [*enumerate(texts), (3, "one"), (3, "another text"), (None, "no id")]


def test_token_ids_match_tiktoken_and_round_trip(spark, rows):
    def build_expected_row(doc_id, text):
        ids = TIKTOKEN.encode_ordinary(text)
        digests = (
            hashlib.sha256(b)
            for b in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        return doc_id, len(ids), *(digest.hexdigest() for digest in digests), tuple(ids)

    actual = bpe.round_trip(documents(spark, rows), RANKS).collect()
    assert Counter((*row[:-1], tuple(row.ids)) for row in actual) == Counter(
        build_expected_row(doc_id, text or "") for doc_id, text in rows
    )


@settings(deadline=None)
@given(st.text("aabeéhnt漢", min_size=1, max_size=60))
def test_merge_pairs_matches_tiktoken(word):
    assert bpe.merge_pairs(word.encode(), RANKS) == TIKTOKEN.encode_ordinary(word)


def test_materialized_ids_decode_to_original_text(spark):
    encoded_df = materialize(
        bpe.encode(documents(spark, enumerate(EDGE_CASE_TEXTS)), RANKS)
    )
    decoded_df = encoded_df.select("doc_id", bpe.decode_ids(spark, F.col("ids"), RANKS))
    assert dict(decoded_df.collect()) == {
        i: (text or "").encode() for i, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_invalid_ids_decode_to_null(spark):
    id_arrays = [
        [RANKS[b"a"], RANKS[b"\xff"]],
        None,
        [],
        [10**6],
        [None],
        [RANKS[b" the"]],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_arrays], "ids array<int>"
    ).coalesce(1)
    actual = ids_df.select(bpe.decode_ids(spark, F.col("ids"), RANKS)).collect()
    assert [row[0] for row in actual] == [b"a\xff", None, b"", None, None, b" the"]


def test_each_distinct_word_is_processed_once_and_layouts_are_not_shuffled(spark):
    rng = random.Random(10)
    n_processed = spark.sparkContext.accumulator(0)
    texts = [" ".join(generate_words(rng, 200, vocabulary=300)) for _ in range(40)]

    def compute_lengths(words):
        n_processed.add(len(words))
        return [[len(word)] for word in words]

    docs = documents(spark, enumerate(texts), n_files=5)
    mapped_df = word_shuffle.map_words(
        docs, str.split, compute_lengths, lambda n: {"n": n}, "n array<int>"
    )
    assert (
        mapped_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    )
    assert dict(mapped_df.collect()) == {
        i: list(map(len, t.split())) for i, t in enumerate(texts)
    }
    assert n_processed.value == len(set(" ".join(texts).split()))


def build_unigram_model_proto(scores):
    """Build a serialized SentencePiece model protobuf with byte fallback from piece scores."""

    def encode_field(number, payload):
        return bytes([number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<fBB", score, 0x18, piece_type),
        )

    normal, unknown, byte = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown),
        *[encode_piece(f"<0x{i:02X}>", 0, byte) for i in range(256)],
    ]
    pieces += [encode_piece(text, score, normal) for text, score in scores.items()]
    byte_fallback = b"\x98\x02\x01"
    keep_spaces = encode_field(1, b"identity") + b"\x20\x00"
    return b"".join(
        [*pieces, encode_field(2, byte_fallback), encode_field(3, keep_spaces)]
    )


def test_unigram_token_counts_match_sentencepiece(spark, tmp_path):
    rng = random.Random(11)
    prefixes = {word[:n] for word in generate_words(rng, 400) for n in (1, 2, 3)}
    pieces = sorted(
        {"▁", *prefixes, *[f"▁{prefix}" for prefix in rng.sample(sorted(prefixes), 60)]}
    )
    path = tmp_path / "unigram.model"
    path.write_bytes(
        build_unigram_model_proto({piece: -rng.uniform(2, 12) for piece in pieces})
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *[" ".join(generate_words(rng, 12, vocabulary=10**7)) for _ in range(200)],
    ]
    processor = SentencePieceProcessor(model_file=str(path))
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), UnigramModel.read(path)
    )
    assert dict(counts_df.collect()) == {
        i: len(processor.encode(t or "")) for i, t in enumerate(texts)
    }


@given(st.lists(st.text("abcé", min_size=1, max_size=8), max_size=8))
def test_trie_finds_optimal_segmentation_and_scores_each_prefix_once(words):
    model = UnigramModel(
        {"a": -1, "b": -2, "ab": -3, "ba": -2, "abc": -9, "cab": -4, "aaa": -3}
    )

    def score_segmentations(word):
        if not word:
            yield 0, 0
        steps = [
            (len(p), score, 1)
            for p, score in model.scores.items()
            if word.startswith(p)
        ]
        if word and word[0] not in model.scores:
            steps.append((1, model.unknown_score, len(word[0].encode())))
        for length, score, count in steps:
            yield from (
                (cost - score, n + count)
                for cost, n in score_segmentations(word[length:])
            )

    trie = PrefixTrie(model)
    assert [trie.insert(word) for word in words] == [
        min(score_segmentations(word))[1] for word in words
    ]
    assert trie.n_nodes == len(
        {word[: i + 1] for word in words for i in range(len(word))}
    )


def test_trie_stores_only_shared_prefixes_to_bound_memory_for_long_words():
    model = UnigramModel({"a": -1, "b": -2, "ab": -1.5, "漢字": -2})
    words = ["ab" + "漢字" * 100_000, "ab" + "漢字" * 100_000 + "a", "b" * 50]
    trie = PrefixTrie(model)
    tracemalloc.start()
    counts = trie.insert_sorted(words)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counts == [100_001, 100_002, 50]
    assert trie.n_nodes == token_counts.MAX_TRIE_DEPTH and peak_bytes < 10**6


@pytest.mark.parametrize("stem", [" https://example.org/page/", " " * 12])
def test_hot_prefix_is_distributed_across_buckets(stem):
    words = [f"{stem}{number}" for number in range(20_000)] + [
        " together",
        " togethers",
    ]
    buckets = word_shuffle.assign_buckets(pa.array(words, pa.binary()), 200)
    assert max(Counter(buckets).values()) < 200 and buckets[-1] == buckets[-2]


def test_token_counts_with_bpe_vocabulary_approximate_sentencepiece(spark, rows):
    path = resolve_tokenizer_file(SENTENCEPIECE_MODEL_FILE)
    model = UnigramModel.read(path)
    processor = SentencePieceProcessor(model_file=str(path))
    actual = count_tokens(documents(spark, rows), model).collect()
    trie = PrefixTrie(model)
    expected = [(i, sum(map(trie.insert, pre_tokens(text or "")))) for i, text in rows]
    assert Counter(map(tuple, actual)) == Counter(expected)
    reference_total = sum(len(processor.encode(text or "")) for _, text in rows)
    assert sum(row.n_tokens for row in actual) == pytest.approx(
        reference_total, rel=0.05
    )
