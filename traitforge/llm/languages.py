"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled texts. Inference splits each full text into
fixed-length windows and averages their probabilities, weighted by byte count. Texts are never
shuffled, and each task holds only one block of texts and one batch of windows in memory.
"""

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from traitforge.llm.batches import concat_ranges, iter_text_blocks, utf8_bytes
from traitforge.llm.byte_network import ByteNetwork, NetworkConfig
from traitforge.llm.columns import valid_utf8_text
from traitforge.operators.splits import SEED
from traitforge.runtime import (
    collect_bounded,
    ship_library,
    create_small_table,
    ensure_parallelism,
)
from traitforge.sources.folders import read_bytes, write_bytes
from traitforge.sources.store import Version

UNDETERMINED = "und"
MAX_TRAINING_TEXTS = 20_000
EXCERPT_BYTES = 1024
MAX_LANGUAGES = 1000
BLOCK_BYTES = 2**23
WINDOWS_PER_BATCH = 2048


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: a network and the language label of each output class."""

    languages: Sequence[str]
    network: ByteNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_texts: int = MAX_TRAINING_TEXTS,
        design: NetworkConfig = NetworkConfig(),
        seed: int = SEED,
    ) -> "LanguageModel":
        """Train a model to predict ``lang`` from at most ``max_texts`` rows, one excerpt per row.

        The sample is stratified with an equal quota per language, and duplicate rows count once.
        Rows with a null language or no letters are ignored; if none remain, the model has no
        languages. Training is deterministic for the same rows and seed, regardless of row order.
        """
        by_language = groupby(
            _sample_training_texts(docs, max_texts, seed), key=lambda pair: pair[0]
        )
        excerpts = {
            language: [text for _, text in pairs] for language, pairs in by_language
        }
        return cls(
            list(excerpts), ByteNetwork.train(list(excerpts.values()), design, seed)
        )

    @classmethod
    def load(cls, version: Version) -> "LanguageModel":
        arrays = np.load(
            io.BytesIO(read_bytes(version.spark, version.path("network.npz")))
        )
        *filters, weights, biases = arrays.values()
        metadata = version.read_note()
        return cls(
            metadata["languages"],
            ByteNetwork(metadata["window"], filters, weights, biases),
        )

    def save(self, version: Version) -> None:
        buffer = io.BytesIO()
        np.savez(buffer, *self.network.parameters)
        write_bytes(version.spark, version.path("network.npz"), buffer.getvalue())
        version.write_note({"languages": self.languages, "window": self.network.window})

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the most probable language ``lang_pred`` and its ``score`` per row.

        Predictions depend only on the text; ties go to the first language in code-point order.
        Null or empty texts and texts without letters get 'und' with score 0, as do all texts if the
        model has no languages. Texts are never truncated. Duplicate rows and null IDs each get a
        result, extra columns are dropped regardless of name, and empty input returns no rows.
        """
        ship_library(docs.sparkSession)
        text = F.when(_has_letter(), valid_utf8_text()).otherwise("").alias("text")
        texts = ensure_parallelism(docs.select("doc_id", "text")).select("doc_id", text)
        prediction_fields = StructType.fromDDL("lang_pred string, score double")
        return texts.mapInArrow(
            self._label, StructType([texts.schema["doc_id"], *prediction_fields])
        )

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return byte-weighted mean probabilities, shaped (texts, languages); 0 for empty texts."""
        (data, offsets), window = utf8_bytes(texts), self.network.window
        lengths = np.diff(offsets)
        n_windows = -(-lengths // window)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[text_indices] + window * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        ends = offsets[text_indices + 1]
        weights = np.minimum(ends - starts, window) / lengths[text_indices]

        probs = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            window_probs = self.network.probabilities(
                self.network.cut(data, starts[batch], ends[batch])
            )
            np.add.at(probs, text_indices[batch], window_probs * weights[batch, None])
        return probs

    def _label(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([UNDETERMINED, *self.languages])
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            probs = np.zeros((block.num_rows, len(labels)))
            if self.languages:
                probs[:, 1:] = self.shares(block["text"])
            predictions = labels.take(probs.argmax(axis=1))
            scores = probs.max(axis=1).clip(max=1)
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "lang_pred": predictions, "score": scores}
            )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_training_texts(
    docs: DataFrame, max_texts: int, seed: int
) -> list[tuple[str, bytes]]:
    """Return (language, excerpt) pairs, sorted by language, for the lowest seeded hashes in each."""
    labelled = docs.select("doc_id", "text", "lang").filter(
        F.isnotnull("lang") & _has_letter()
    )
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    text_bytes = valid_utf8_text().cast("binary")
    counts_df = labelled.groupBy("lang").agg(F.count_distinct(row_hash))
    counts = collect_bounded(counts_df, MAX_LANGUAGES, "languages")
    if len(counts) > max_texts:
        raise ValueError(
            f"{max_texts:,} texts are too few for {len(counts)} languages."
        )

    # Oversample by five standard deviations so that each language can fill its quota.
    quota = max_texts // max(1, len(counts))
    oversample_size = quota + 5 * int(quota**0.5) + 20
    fractions = [(language, oversample_size / n_rows) for language, n_rows in counts]
    fractions = create_small_table(
        docs.sparkSession, fractions, "lang string, limit double"
    )
    start = (
        F.pmod(row_hash, F.greatest(F.length(text_bytes) - EXCERPT_BYTES, F.lit(0)) + 1)
        + 1
    )
    sample_df = (
        labelled.withColumn("draw", row_hash / 2.0**64 + 0.5)
        .join(F.broadcast(fractions), "lang")
        .filter("draw <= limit")
        .select(
            "lang", "draw", F.substring(text_bytes, start.cast("int"), EXCERPT_BYTES)
        )
        .distinct()
    )
    sample_rows = sorted(
        collect_bounded(sample_df, 3 * oversample_size * len(counts), "training texts")
    )
    return [
        (language, bytes(excerpt))
        for language, rows in groupby(sample_rows, key=lambda row: row.lang)
        for _, _, excerpt in list(rows)[:quota]
    ]
