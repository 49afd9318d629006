"""Process each distinct word of a corpus once and reassemble the results in document order.

1. Documents are grouped into blocks and split into words. Each block stores a *layout* (the
   dictionary index of the word at each position) and sends its distinct words to hash buckets.
2. Each bucket deduplicates words across blocks, encodes them, and joins the results to the requests.
3. The responses are shuffled back to their blocks and reordered using the layout.

A word is shuffled at most once per block, so frequent words do not become hot keys. Requests and
responses are sent as one compressed packet per block and bucket. Layouts are stored bucketed by
block and never shuffled.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitforge.llm.batches import (
    to_list_array,
    split_by_weight,
    flatten_list_array,
    lengths_to_offsets,
    run_offsets,
    iter_text_blocks,
)
from traitforge.llm.columns import valid_utf8_text
from traitforge.runtime import new_scratch_path, ship_library
from traitforge.sources.buckets import default_buckets, read_bucketed, write_bucketed

BLOCK_BYTES = 2**23
MAX_BUCKETS = 4096
# Words are bucketed by a prefix of this length, which helps trie lookups and compression.
PREFIX_BYTES = 8
# Prefixes with more words than this in one block (e.g. URLs) are spread across all buckets.
MAX_WORDS_PER_PREFIX = 512
# Per-bucket request batch size and cache size, in words.
WORDS_PER_BATCH = 2**19
MAX_CACHED_WORDS = 2**21
# Limits on how much text is held as Python strings at a time.
SPLIT_BYTES = 2**19
WORDS_PER_CALL = 2**13

SplitFn = Callable[[str], list[str]]
EncodeFn = Callable[[list[str]], Sequence[Sequence[int]]]
FinalizeFn = Callable[[pa.ListArray], dict[str, pa.Array]]

_INT_LIST_TYPE = pa.list_(pa.int32())
_PACKET_SCHEMA = "bucket int, lengths binary, content binary"
_BLOCK_SCHEMA = f"doc_ids array<bigint>, n_words binary, layout binary, requests array<struct<{_PACKET_SCHEMA}>>"


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def map_words(
    docs: DataFrame,
    split: SplitFn,
    encode: EncodeFn,
    finalize: FinalizeFn,
    output_schema: str,
) -> DataFrame:
    """Encode each document's words and return its ``doc_id`` with the ``output_schema`` columns.

    ``encode`` takes distinct words in ascending order and returns a sequence of integers for each.
    ``finalize`` takes each document's integers in order and returns the ``output_schema`` columns.
    """
    spark = docs.sparkSession
    ship_library(spark)
    path = new_scratch_path(spark)
    n_partitions = default_buckets(spark)
    build_blocks = partial(
        _build_request_blocks, split=split, n_buckets=min(n_partitions, MAX_BUCKETS)
    )
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    blocks = texts.mapInArrow(build_blocks, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    write_bucketed(blocks, path, ["block"], n_partitions)
    blocks = read_bucketed(spark, path, blocks.schema, ["block"], n_partitions)

    def process_bucket(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _process_requests(requests, encode)

    def reassemble(block: pa.Table, responses: pa.Table) -> pa.Table:
        output_columns = finalize(_reassemble(block, responses))
        return pa.table({"doc_id": pc.list_flatten(block["doc_ids"]), **output_columns})

    requests = blocks.select(F.col("block").alias("sender"), F.inline("requests"))
    responses = requests.groupBy("bucket").applyInArrow(
        process_bucket, f"sender bigint, {_PACKET_SCHEMA}"
    )
    cogrouped = (
        blocks.drop("requests").groupBy("block").cogroup(responses.groupBy("sender"))
    )
    return cogrouped.applyInArrow(reassemble, f"doc_id bigint, {output_schema}")


def assign_buckets(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Return the hash bucket of each of a block's distinct words, given as bytes.

    A prefix may be hot in some blocks but not others, so a word is encoded in at most two buckets.
    """
    prefixes = pc.binary_slice(words, 0, PREFIX_BYTES)
    prefix_ids = prefixes.dictionary_encode().indices.to_numpy()
    is_hot = pa.array(np.bincount(prefix_ids)[prefix_ids] > MAX_WORDS_PER_PREFIX)
    keys = pc.if_else(is_hot, words, prefixes).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh32_intdigest, keys), np.int64) % n_buckets


def _build_request_blocks(
    batches: Iterable[pa.RecordBatch], split: SplitFn, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        n_words, word_indices, words = _dictionary_encode_words(block["text"], split)
        buckets = assign_buckets(words, n_buckets)
        keys = pa.table({"bucket": buckets, "word": words})
        order = pc.sort_indices(
            keys, [(key, "ascending") for key in keys.column_names]
        ).to_numpy()
        words, buckets = words.take(order), buckets[order]
        offsets = run_offsets(buckets)
        packets = [
            _pack_words(words[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        requests = _build_packet_batch(buckets[offsets[:-1]], packets).to_struct_array()
        yield pa.record_batch(
            {
                "doc_ids": to_list_array([0, len(block)], block["doc_id"]),
                "n_words": [_compress_ints(n_words)],
                "layout": [
                    _compress_ints(np.argsort(order).astype(np.int32)[word_indices])
                ],
                "requests": to_list_array([0, len(requests)], requests),
            }
        )


def _dictionary_encode_words(
    texts: pa.Array, split: SplitFn
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the word count per text, the dictionary index at each position, and the distinct words."""
    chunks = [
        pa.array(map(split, texts[rows].to_pylist()), pa.list_(pa.binary()))
        for rows in split_by_weight(pc.binary_length(texts).to_numpy(), SPLIT_BYTES)
    ]
    word_lists = pa.chunked_array(chunks)
    encoded = pc.list_flatten(word_lists).combine_chunks().dictionary_encode()
    n_words = pc.list_value_length(word_lists).to_numpy()
    return n_words, encoded.indices.to_numpy(), encoded.dictionary


def _process_requests(
    requests: Iterable[pa.RecordBatch], encode: EncodeFn
) -> Iterator[pa.RecordBatch]:
    """Encode one bucket's requests. A full cache is cleared, which only costs recomputation."""
    cached_words = pa.array([], pa.string())
    cached_ids = pa.array([], _INT_LIST_TYPE)
    for senders, buckets, word_arrays in _batch_requests(requests):
        if len(cached_words) > MAX_CACHED_WORDS:
            cached_words = cached_words[:0]
            cached_ids = cached_ids[:0]
        words = pa.concat_arrays(word_arrays)
        uncached = (
            words.filter(pc.invert(pc.is_in(words, cached_words))).unique().sort()
        )
        new_ids = [
            pa.array(
                encode(uncached[start : start + WORDS_PER_CALL].to_pylist()),
                _INT_LIST_TYPE,
            )
            for start in range(0, len(uncached), WORDS_PER_CALL)
        ]
        cached_words = pa.concat_arrays([cached_words, uncached])
        cached_ids = pa.concat_arrays([cached_ids, *new_ids])
        ids, offsets = cached_ids.take(
            pc.index_in(words, cached_words)
        ), lengths_to_offsets(list(map(len, word_arrays)))
        packets = [
            _pack_int_lists(ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        yield _build_packet_batch(buckets, packets).add_column(
            0, "sender", pa.array(senders, pa.int64())
        )


def _batch_requests(requests: Iterable[pa.RecordBatch]) -> Iterator[Iterable[tuple]]:
    """Yield the requests' senders, buckets and words in batches of about ``WORDS_PER_BATCH`` words."""
    pending, n_words = [], 0
    for batch in requests:
        for request in batch.to_pylist():
            words = _unpack_words(request["lengths"], request["content"])
            pending.append((request["sender"], request["bucket"], words))
            n_words += len(words)
            if n_words >= WORDS_PER_BATCH:
                yield zip(*pending)
                pending, n_words = [], 0
    if pending:
        yield zip(*pending)


def _reassemble(block: pa.Table, responses: pa.Table) -> pa.ListArray:
    responses = responses.sort_by("bucket")
    lengths, content = (
        _decompress_ints(*responses[name].to_pylist())
        for name in ("lengths", "content")
    )
    n_words, layout = (
        _decompress_ints(block[name][0].as_py()) for name in ("n_words", "layout")
    )
    ordered = to_list_array(lengths_to_offsets(lengths), content).take(layout)
    return to_list_array(
        ordered.offsets.to_numpy()[lengths_to_offsets(n_words)], ordered.values
    )


def _build_packet_batch(
    buckets: Sequence[int], packets: Sequence[tuple[bytes, bytes]]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": pa.array(buckets, pa.int32()),
            "lengths": pa.array([lengths for lengths, _ in packets], pa.binary()),
            "content": pa.array([content for _, content in packets], pa.binary()),
        }
    )


def _pack_words(words: pa.Array) -> tuple[bytes, bytes]:
    content = pc.binary_join(to_list_array([0, len(words)], words), b"")[0].as_py()
    return _compress_ints(pc.binary_length(words).to_numpy()), zstandard.compress(
        content
    )


def _unpack_words(lengths: bytes, content: bytes) -> pa.Array:
    offsets = lengths_to_offsets(_decompress_ints(lengths)).astype(np.int32)
    buffers = pa.py_buffer(offsets), pa.py_buffer(zstandard.decompress(content))
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def _pack_int_lists(int_lists: pa.ListArray) -> tuple[bytes, bytes]:
    return _compress_ints(pc.list_value_length(int_lists).to_numpy()), _compress_ints(
        flatten_list_array(int_lists)
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle 32-bit integers (group their bytes by position) and compress them with zstd."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    )


def _decompress_ints(*packed: bytes) -> np.ndarray:
    planes = [
        np.frombuffer(zstandard.decompress(p), np.uint8).reshape(4, -1) for p in packed
    ]
    return np.frombuffer(b"".join(plane.T.tobytes() for plane in planes), "<i4")
