"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

A run is a maximal periodic sequence of words that is at least ``min_length`` words long and at
least twice as long as its smallest period. Words are split on ASCII whitespace and compared
exactly. Each task processes blocks of complete texts, with no shuffle.

Every word in a run lies in a window of half ``min_length`` words that occurs at least twice in the
text. Other words cannot be part of a run, so each sequence of them is replaced by a single unique
symbol before the Lyndon search.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from traitforge.llm.batches import to_list_array, lengths_to_offsets, iter_text_blocks
from traitforge.llm.columns import valid_utf8_text
from traitforge.llm.lyndon import maximal_runs
from traitforge.runtime import ship_library, ensure_parallelism

MIN_RUN_WORDS = 12
BLOCK_BYTES = 2**20

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_runs(docs: DataFrame, min_length: int = MIN_RUN_WORDS) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for each row.

    Runs are sorted by start and period, and word positions are zero-based. ``collapsed`` drops the
    words after the first period of each run and joins the rest with single spaces. Null text is
    treated as empty, with no words or runs. Texts of any length are searched in full, using a few
    hundred bytes of memory per repeated word. Duplicate rows and null ids each get a result, other
    columns are dropped regardless of name, and empty input produces no rows.
    """
    if min_length < 2:
        raise ValueError("A run has at least two words.")
    ship_library(docs.sparkSession)
    texts = ensure_parallelism(docs.select("doc_id", valid_utf8_text().alias("text")))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_runs_in_block(block, min_length)
            for block in iter_text_blocks(batches, BLOCK_BYTES)
        )

    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_RESULT_SCHEMA)])
    return texts.mapInArrow(search_batches, schema)


def _find_runs_in_block(block: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    tokens = pc.ascii_split_whitespace(block["text"].cast(pa.string()))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    doc_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()

    def compute_doc_offsets(positions: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(
            np.bincount(doc_indices[positions], minlength=block.num_rows)
        )

    symbols = words.dictionary_encode().indices.to_numpy()
    starts, lengths, periods = _find_runs_within_texts(
        symbols, doc_indices, min_length
    ).T
    keep_indices = np.flatnonzero(
        ~_coverage_mask(len(words), starts + periods, starts + lengths)
    )
    doc_offsets = compute_doc_offsets(np.arange(len(words)))
    fields = starts - doc_offsets[doc_indices[starts]], lengths, periods
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_words": np.diff(doc_offsets),
            "runs": to_list_array(
                compute_doc_offsets(starts),
                pa.StructArray.from_arrays(fields, _RUN_FIELDS),
            ),
            "collapsed": pc.binary_join(
                to_list_array(
                    compute_doc_offsets(keep_indices), words.take(keep_indices)
                ),
                " ",
            ),
        }
    )


def _find_runs_within_texts(
    symbols: np.ndarray, doc_indices: np.ndarray, min_length: int
) -> np.ndarray:
    """Call ``maximal_runs`` on many texts at once, with unique separators that no run can cross."""
    positions = np.flatnonzero(
        _repeated_window_mask(symbols, doc_indices, (min_length + 1) // 2)
    )
    gaps = (
        np.flatnonzero((np.diff(positions) > 1) | (np.diff(doc_indices[positions]) > 0))
        + 1
    )
    runs = maximal_runs(np.insert(symbols[positions], gaps, -gaps), min_length)
    runs[:, 0] = np.insert(positions, gaps, -1)[runs[:, 0]]
    return runs


def _repeated_window_mask(
    symbols: np.ndarray, doc_indices: np.ndarray, width: int
) -> np.ndarray:
    """Flag the words in windows that repeat within their text, with rare false positives."""
    n_windows = max(0, len(symbols) - width + 1)
    hashes = doc_indices[:n_windows].astype(np.uint64)
    for offset in range(width):
        hashes = hashes * _HASH_MULTIPLIER + symbols[
            offset : offset + n_windows
        ].astype(np.uint64)
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    starts = order[np.concatenate([duplicates, duplicates + 1])]
    return _coverage_mask(len(symbols), starts, starts + width)


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` flagging positions inside any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas.cumsum()[:size] > 0
