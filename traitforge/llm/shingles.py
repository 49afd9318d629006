"""Build word shingle sets for documents, keeping only shingles shared with other documents.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
yields one shingle, and a text with no words yields none. Shingles are identified by a 64-bit hash.
A shingle unique to one document cannot be in any intersection, so it only counts toward set size.

Texts are scanned twice and never shuffled. The first pass computes set sizes and finds hot (most
frequent) shingles. The second hash-partitions shingles into buckets for counting; hot shingles,
whose counts are already known, are salted by document to avoid skew. Shared shingles are then
shuffled to their document's bucket. Both shuffles pack entries into one row (a packet) per sender
and bucket.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from traitforge.llm.batches import (
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    run_offsets,
    iter_text_blocks,
)
from traitforge.llm.columns import valid_utf8_text
from traitforge.runtime import materialize, ship_library

BLOCK_BYTES = 2**22
BUCKET_SHINGLES = 2**21
MAX_TASKS = 2**17
# Each block reports shingles found in at least this many documents; the highest totals are hot.
MIN_REPORTED_COUNT = 3
HOT_ABOVE = 500
MAX_HOT_CANDIDATES = 2**23
MAX_HOT_SHINGLES = 2**17

# A token stores a frequency class in its top byte and a unique shingle id in the remaining bits.
CLASS_SHIFT = 56
HOT_CLASS = 127
# Sentinel for a duplicate shingle already counted in another row of the same document.
REPEAT_MARKER = -1

_PACKET_SCHEMA = "bucket int, owners array<long>, entries array<long>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets:
    """Shingle sets for a corpus. Rows with the same id form one document, whose set is the union of
    their shingles. Rows with a null id are dropped."""

    def __init__(self, docs: DataFrame, width: int):
        ship_library(docs.sparkSession)
        valid_docs = docs.filter(F.isnotnull("doc_id"))
        self._texts = valid_docs.select(
            F.col("doc_id").cast("long"), valid_utf8_text().alias("text")
        )
        self._width = width

    def shared(self) -> DataFrame:
        """Return each document's ``n_rows``, set ``size`` and ``tokens``, one per shingle shared
        with another document. Smaller tokens are rarer in the corpus; the array is unsorted.
        """
        spark = self._texts.sparkSession
        rows = self._census.select(F.inline(F.arrays_zip("doc_id", "salt", "size")))
        n_entries = rows.agg(F.sum(F.col("size") + 1)).first()[0] or 0
        n_buckets = max(
            spark.sparkContext.defaultParallelism, n_entries // BUCKET_SHINGLES + 1
        )
        hot = spark.sparkContext.broadcast(self._hot_shingles(n_entries))

        def group_by_bucket(df: DataFrame) -> GroupedData:
            # Hash partitioning on bucket id would give some tasks several buckets and others none.
            return df.repartitionById(min(n_buckets, MAX_TASKS), "bucket").groupBy(
                "bucket"
            )

        def emit_tokens(packets: pa.Table) -> pa.Table:
            return pa.table(_emit_shared_tokens(packets, n_buckets, hot.value))

        partition_fn = partial(
            _partition_shingles, width=self._width, n_buckets=n_buckets, hot=hot
        )
        tokens = group_by_bucket(
            self._texts.mapInArrow(partition_fn, _PACKET_SCHEMA)
        ).applyInArrow(emit_tokens, _PACKET_SCHEMA)
        doc_buckets = group_by_bucket(
            rows.withColumn("bucket", (F.col("salt") % n_buckets).cast("int"))
        )
        return doc_buckets.cogroup(group_by_bucket(tokens)).applyInArrow(
            _aggregate_document_tokens,
            "doc_id long, n_rows long, size long, tokens array<long>",
        )

    @cached_property
    def _census(self) -> DataFrame:
        names = "doc_id", "salt", "size", "shingle", "n_docs"
        schema = ", ".join(f"{name} array<long>" for name in names)
        return materialize(
            self._texts.mapInArrow(partial(_census, width=self._width), schema)
        )

    def _hot_shingles(self, n_entries: int) -> pa.Array:
        """Return up to ``MAX_HOT_SHINGLES`` of the most frequent shingles, least frequent first."""
        partial_counts = self._census.select(
            F.inline(F.arrays_zip("shingle", "n_docs"))
        )
        totals = partial_counts.groupBy("shingle").agg(F.sum("n_docs").alias("n_docs"))
        threshold = max(HOT_ABOVE, n_entries // MAX_HOT_CANDIDATES)
        hot_df = totals.filter(F.col("n_docs") > threshold).orderBy(
            F.desc("n_docs"), "shingle"
        )
        return (
            hot_df.limit(MAX_HOT_SHINGLES).toArrow()["shingle"].combine_chunks()[::-1]
        )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct shingles."""
    splits = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(splits.flatten(), "")
    rows = pc.list_parent_indices(splits).filter(is_word).to_numpy()
    words = splits.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    padded_hashes = np.pad(word_hashes[words.indices.to_numpy()], (0, width))

    n_words = np.bincount(rows, minlength=len(texts))
    n_remaining = n_words.cumsum()[rows] - np.arange(len(rows))
    hashes = np.zeros(len(rows), np.uint64)
    for step in range(width):
        hashes += padded_hashes[step : step + len(rows)] * (n_remaining > step)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    is_start = n_remaining >= np.minimum(n_words, width)[rows]
    rows = rows[is_start]
    hashes = hashes[is_start].view(np.int64)

    offsets = run_offsets(rows).tolist()
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    unique_idx = run_offsets(rows, hashes)[:-1]
    return rows[unique_idx], hashes[unique_idx]


def _census(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        rows, hashes = hash_shingles(block["text"], width)
        shingles, n_docs = np.unique(hashes, return_counts=True)
        columns = {
            "doc_id": block["doc_id"],
            "salt": _compute_salts(block["doc_id"].to_numpy()),
            "size": np.bincount(rows, minlength=len(block)),
            "shingle": shingles[n_docs >= MIN_REPORTED_COUNT],
            "n_docs": n_docs[n_docs >= MIN_REPORTED_COUNT],
        }
        yield pa.record_batch(
            {name: to_list_array([0, len(c)], c) for name, c in columns.items()}
        )


def _partition_shingles(
    batches: Iterable[pa.RecordBatch], width: int, n_buckets: int, hot: Broadcast
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        rows, shingles = hash_shingles(block["text"], width)
        doc_ids = block["doc_id"].to_numpy()[rows]
        keys = np.where(
            _lookup_hot_indices(shingles, hot.value) < 0,
            shingles,
            _compute_salts(doc_ids),
        )
        yield _build_packets(keys % n_buckets, doc_ids, shingles)


def _emit_shared_tokens(
    packets: pa.Table, n_buckets: int, hot: pa.Array
) -> pa.RecordBatch:
    """Emit one token per document for each shared shingle in this bucket."""
    doc_ids, shingles = _filter_recurring_shingles(packets, hot)
    order = np.lexsort((doc_ids, shingles))
    doc_ids = doc_ids[order]
    shingles = shingles[order]
    unique_idx = run_offsets(shingles, doc_ids)[:-1]

    offsets = run_offsets(shingles[unique_idx])
    n_docs = np.diff(offsets)
    hot_idx = _lookup_hot_indices(shingles[unique_idx[offsets[:-1]]], hot)
    freq_classes = np.minimum(4 * np.log2(n_docs), HOT_CLASS - 1).astype(np.int64)
    shingle_ids = np.arange(len(n_docs)) * n_buckets + packets["bucket"][0].as_py()
    freq_classes[hot_idx >= 0], shingle_ids[hot_idx >= 0] = (
        HOT_CLASS,
        hot_idx[hot_idx >= 0],
    )

    tokens = np.full(len(doc_ids), REPEAT_MARKER)
    tokens[unique_idx] = np.repeat(freq_classes << CLASS_SHIFT | shingle_ids, n_docs)
    emit_mask = tokens >> CLASS_SHIFT != 0
    return _build_packets(
        _compute_salts(doc_ids[emit_mask]) % n_buckets,
        doc_ids[emit_mask],
        tokens[emit_mask],
    )


def _aggregate_document_tokens(rows: pa.Table, packets: pa.Table) -> pa.Table:
    grouped = rows.group_by("doc_id", use_threads=False)
    docs = grouped.aggregate([("size", "count"), ("size", "sum")])
    doc_idx = pc.index_in(pc.list_flatten(packets["owners"]), docs["doc_id"]).to_numpy()
    tokens = flatten_list_array(packets["entries"])
    n_duplicates = np.bincount(doc_idx[tokens == REPEAT_MARKER], minlength=len(docs))
    doc_idx = doc_idx[tokens != REPEAT_MARKER]
    tokens = tokens[tokens != REPEAT_MARKER]
    offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(docs)))
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_rows": docs["size_count"],
            "size": docs["size_sum"].to_numpy() - n_duplicates,
            "tokens": to_list_array(offsets, tokens[np.argsort(doc_idx)]),
        }
    )


def _build_packets(
    buckets: np.ndarray, owners: np.ndarray, entries: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per bucket, sorted by document id for better compression."""
    order = np.lexsort(
        (owners, buckets.astype(np.min_scalar_type(buckets.max(initial=0))))
    )
    offsets = run_offsets(buckets[order])
    return pa.record_batch(
        {
            "bucket": buckets[order[offsets[:-1]]].astype(np.int32),
            "owners": to_list_array(offsets, owners[order]),
            "entries": to_list_array(offsets, entries[order]),
        }
    )


def _filter_recurring_shingles(
    packets: pa.Table, hot: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return document ids and hashes for entries whose shingle is hot or occurs more than once."""
    doc_ids = pc.list_flatten(packets["owners"])
    shingles = pc.list_flatten(packets["entries"])
    sorted_hashes = np.sort(shingles.to_numpy())
    duplicates = pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    is_recurring = pc.is_in(shingles, pa.concat_arrays([duplicates.unique(), hot]))
    return (
        doc_ids.filter(is_recurring).to_numpy(),
        shingles.filter(is_recurring).to_numpy(),
    )


def _compute_salts(ids: np.ndarray) -> np.ndarray:
    """Hash ids into salts that distribute documents evenly, regardless of patterns in the ids."""
    return ((ids.view(np.uint64) * _HASH_MULTIPLIER) >> np.uint64(32)).view(np.int64)


def _lookup_hot_indices(shingles: np.ndarray, hot: pa.Array) -> np.ndarray:
    """Return each shingle's index in ``hot``, or -1 if it is absent."""
    return pc.index_in(shingles, hot).fill_null(-1).to_numpy()
