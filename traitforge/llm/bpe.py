"""Byte-level byte-pair encoding (BPE) and decoding with a vocabulary of merge ranks.

Encoding deduplicates words with a global shuffle: each distinct pre-token in the corpus is encoded
once, and its ids are joined back and reassembled by position. Decoding joins ids to a lookup table
of token bytes, which is only as large as the vocabulary and is therefore broadcast.
"""

import base64
import hashlib
import heapq
from collections.abc import Buffer, Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.llm.batches import to_list_array, split_by_weight, lengths_to_offsets
from traitforge.llm.word_shuffle import FinalizeFn, map_words
from traitforge.runtime import ship_library

# Pre-tokenization pattern for GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

IDS_PER_JOIN = 2**19

Ranks = Mapping[bytes, int]


def read_ranks(path: str | Path) -> Ranks:
    """Read a ``.tiktoken`` file. Each line has a Base64 token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} does not have a token for every byte.")
    return ranks


def encode(docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, without special tokens.

    Null and empty texts produce no tokens. Duplicate rows and rows with a null id are each encoded.
    Texts and words may be any length. All other columns are dropped regardless of name, and an
    empty input returns no rows.
    """
    return _encode(docs, ranks, pattern, lambda ids: {"ids": ids}, "ids array<int>")


def decode_ids(spark: SparkSession, ids: Column, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes, or to null if it is null or contains an unknown id."""
    broadcast_tokens = _broadcast_token_table(spark, ranks)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _lookup_token_bytes(id_lists, broadcast_tokens.value)

    return decode(ids.cast("array<int>"))


def round_trip(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN, with_ids: bool = True
) -> DataFrame:
    """Encode and decode in the same task, returning ``n_tokens``, two digests and optional ``ids``.

    ``ids_sha256`` hashes the ids in token file format (32-bit little-endian).
    ``decoded_sha256`` matches the input text's digest, which verifies that encoding is lossless.
    """
    broadcast_tokens = _broadcast_token_table(docs.sparkSession, ranks)

    def build_output_columns(ids: pa.ListArray) -> dict[str, pa.Array]:
        columns = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": _sha256_digests(
                id_list.values.to_numpy().astype("<u4") for id_list in ids
            ),
            "decoded_sha256": _sha256_digests(
                text.as_py()
                for text in _lookup_token_bytes(ids, broadcast_tokens.value)
            ),
        }
        return {**columns, "ids": ids} if with_ids else columns

    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return _encode(
        docs,
        ranks,
        pattern,
        build_output_columns,
        schema + ", ids array<int>" * with_ids,
    )


def merge_pairs(word: bytes, ranks: Ranks) -> list[int]:
    """Encode one pre-token by merging the lowest-ranked adjacent pair (leftmost on ties) until no
    merges remain. A heap avoids quadratic time on very long words."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # The token starting at i ends at end_of[i]; the token ending at i starts at start_of[i].
    end_of = list(range(1, size + 2))
    start_of = list(range(-1, size))
    pairs = [(ranks.get(word[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)]
    merge_heap = sorted(pair for pair in pairs if pair[0] is not None)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if end_of[start] != middle or end_of[middle] != end:
            continue
        end_of[start], end_of[middle], start_of[end] = end, 0, start
        for left, boundary, right in (start_of[start], start, end), (
            start,
            end,
            end_of[end],
        ):
            if (
                left >= 0
                and right <= size
                and (rank := ranks.get(word[left:right])) is not None
            ):
                heapq.heappush(merge_heap, (rank, left, boundary, right))
    return [
        ranks[word[start : end_of[start]]] for start in range(size) if end_of[start]
    ]


def _encode(
    docs: DataFrame, ranks: Ranks, pattern: str, finalize_fn: FinalizeFn, schema: str
) -> DataFrame:
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    splitter = regex.compile(pattern)

    def encode_words(words: list[str]) -> list[list[int]]:
        return [merge_pairs(word.encode(), broadcast_ranks.value) for word in words]

    return map_words(
        docs, lambda text: splitter.findall(text), encode_words, finalize_fn, schema
    )


def _broadcast_token_table(spark: SparkSession, ranks: Ranks) -> Broadcast:
    ship_library(spark)
    token_table = pa.table(
        {"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )
    return spark.sparkContext.broadcast(token_table)


def _lookup_token_bytes(id_lists: pa.Array, token_table: pa.Table) -> pa.Array:
    """Decode each id list to bytes with an order-preserving hash join against the token table."""
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    chunks = []
    for row_slice in split_by_weight(lengths, IDS_PER_JOIN):
        token_indices = pc.index_in(id_lists[row_slice].flatten(), token_table["id"])
        token_bytes = token_table["bytes"].take(token_indices).combine_chunks()
        decoded = pc.binary_join(
            to_list_array(lengths_to_offsets(lengths[row_slice]), token_bytes), b""
        )
        chunks.append(pc.if_else(id_lists[row_slice].is_valid(), decoded, None))
    return pa.concat_arrays(chunks)


def _sha256_digests(buffers: Iterable[Buffer]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
    )
