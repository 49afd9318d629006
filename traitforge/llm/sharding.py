"""Size-balanced sharding using a fixed set of virtual slots.

Each record is hashed to one of thousands of slots, and a versioned map assigns slots to shards so
that shards have roughly equal byte sizes. Rebalancing updates the map, and only records in
reassigned slots move. Only the map is collected to the driver, with one entry per slot.

The hash key is the text, so duplicate texts land in the same shard. The exception is a skewed text
whose duplicates together exceed the target shard size, although a single copy would fit. The map
lists these texts in ``scattered``, and their rows are salted so that each is hashed separately.
Other texts in the same slot stay together.
"""

import heapq
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.functions.values import typed_literal
from traitforge.llm.columns import text_or_empty, unique_column_name
from traitforge.operators.ordering import rank_rows
from traitforge.runtime import collect_bounded, materialize
from traitforge.sources.store import Version, load_json, new_version, save_json

# A shard is rebalanced once it exceeds the target size by more than this fraction.
TOLERANCE = 0.01


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard assignments and the hashes of salted texts. Version 0 has no shards."""

    shards: Sequence[int]
    n_shards: int = 0
    scattered: Sequence[int] = ()
    version: int = 0

    @classmethod
    def blank(cls, n_slots: int = 4096) -> "SlotMap":
        """Create an initial map. Use about 100 slots per shard at the maximum shard count."""
        return cls([0] * n_slots)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SlotMap":
        return cls(**load_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        save_json(spark, asdict(self), path)

    def with_slots(self, records: DataFrame) -> DataFrame:
        """Add ``is_scattered`` and ``virtual_slot`` to rows with ``doc_id`` and ``text_hash``."""

        def assign_slots(df: DataFrame, key: Column, is_scattered: bool) -> DataFrame:
            slot = (
                F.pmod(key, F.lit(len(self.shards))).cast("int").alias("virtual_slot")
            )
            return df.select(
                *records.columns, slot, F.lit(is_scattered).alias("is_scattered")
            )

        is_skewed = F.col("text_hash").isin(list(self.scattered))
        unsalted = assign_slots(records.filter(~is_skewed), F.col("text_hash"), False)
        if not self.scattered:
            return unsalted
        # Salt with the rank to distinguish rows that have the same text and doc_id.
        ranked = rank_rows(
            records.filter(is_skewed), ["row"], by=["text_hash", "doc_id"]
        )
        return unsalted.union(
            assign_slots(ranked, F.xxhash64("text_hash", "doc_id", "rank"), True)
        )

    def shard_of(self, slot: Column) -> Column:
        return typed_literal(list(self.shards), "array<int>")[slot]

    def rebalanced(self, slot_bytes: Sequence[int], n_shards: int) -> "SlotMap":
        """Return the next map version. Only slots on removed or overloaded shards move; they are
        reassigned, largest first, to the least loaded shard."""
        target_bytes = sum(slot_bytes) / n_shards
        shards = list(self.shards)
        loads = dict.fromkeys(range(min(self.n_shards, n_shards)), 0)
        for shard, size in zip(shards, slot_bytes):
            if shard in loads:
                loads[shard] += size
        overloaded = {
            shard
            for shard, load in loads.items()
            if load > target_bytes * (1 + TOLERANCE)
        }

        unassigned_slots = []
        for slot in sorted(range(len(shards)), key=lambda slot: -slot_bytes[slot]):
            shard, size = shards[slot], slot_bytes[slot]
            if shard not in loads:
                unassigned_slots.append(slot)
            elif shard in overloaded and 0 < size <= loads[shard] - target_bytes:
                unassigned_slots.append(slot)
                loads[shard] -= size

        load_heap = sorted((loads.get(shard, 0), shard) for shard in range(n_shards))
        for slot in unassigned_slots:
            load, shard = load_heap[0]
            # Assign empty slots round-robin so that future records are distributed evenly.
            shards[slot] = shard if slot_bytes[slot] else slot % n_shards
            heapq.heapreplace(load_heap, (load + slot_bytes[slot], shard))
        return replace(self, shards=shards, n_shards=n_shards, version=self.version + 1)

    def moves_since(self, previous: "SlotMap") -> dict[int, tuple[int, int]]:
        """Return the old and new shard of each reassigned slot."""
        pairs = enumerate(zip(previous.shards, self.shards, strict=True))
        return {slot: (old, new) for slot, (old, new) in pairs if old != new}


class Sharding:
    """Assign documents to ``n_shards`` shards, using a new map or rebalancing a ``previous`` one.

    A record's size is its text's UTF-8 byte length plus one. Null text counts as zero bytes, and
    long text is never truncated. Every row is a record, including duplicates and rows with a null
    id. Other columns are written unchanged, regardless of their names. Empty input produces no rows
    and an evenly distributed map.
    """

    def __init__(self, docs: DataFrame, n_shards: int, previous: SlotMap | None = None):
        self._docs = docs
        self._n_shards = n_shards
        self._previous = previous or SlotMap.blank()
        if not 1 <= n_shards <= len(self._previous.shards):
            raise ValueError(
                "The number of shards must be from 1 to the number of slots."
            )

    @cached_property
    def slot_map(self) -> SlotMap:
        """The next version of the slot map, rebalanced for these documents."""
        current = self._previous
        sizes = self._slot_bytes(current)
        target = sum(sizes) / self._n_shards
        if max(sizes) > target:
            skewed = self._texts_above(
                target, [slot for slot, n in enumerate(sizes) if n > target]
            )
            current = replace(current, scattered=sorted({*current.scattered, *skewed}))
            sizes = self._slot_bytes(current)
        return current.rebalanced(sizes, self._n_shards)

    def placement(self) -> DataFrame:
        """Return each row's ``size``, ``text_crc32``, ``virtual_slot``, ``is_scattered``, ``shard``
        and zero-based ``position`` within the shard, in the order used by ``write``."""
        sort_cols = ["virtual_slot", "text_hash", "doc_id", "row"]
        ranked = rank_rows(self._with_shards(self._records), sort_cols, by=["shard"])
        position = (F.col("rank") - 1).alias("position")
        placement_cols = "virtual_slot", "is_scattered", "shard", position
        return ranked.select("doc_id", "size", "text_crc32", *placement_cols)

    def write(self, path: str) -> Version:
        """Write the documents, partitioned by shard, and the slot map as a new version.

        Multiple tasks can write each shard, so shard size is not limited.
        """
        records = self._docs.select(
            "doc_id", *_row_identity_columns(), F.struct("*").alias("document")
        )
        keys = ["shard", "virtual_slot", "text_hash", "doc_id"]
        sorted_df = (
            self._with_shards(records)
            .repartitionByRange(*keys)
            .sortWithinPartitions(*keys)
        )
        shard_col = unique_column_name(self._docs, "shard")
        with new_version(self._docs.sparkSession, path) as version:
            output_df = sorted_df.select("document.*", F.col("shard").alias(shard_col))
            output_df.write.partitionBy(shard_col).parquet(version.path())
            version.write_note(asdict(self.slot_map))
        return version

    @cached_property
    def _records(self) -> DataFrame:
        text = text_or_empty()
        return materialize(
            self._docs.select(
                "doc_id",
                (F.octet_length(text).cast("long") + 1).alias("size"),
                F.crc32(text.cast("binary")).alias("text_crc32"),
                *_row_identity_columns(),
            )
        )

    def _with_shards(self, records: DataFrame) -> DataFrame:
        shard = self.slot_map.shard_of(F.col("virtual_slot"))
        return self.slot_map.with_slots(records).withColumn("shard", shard)

    def _slot_bytes(self, slot_map: SlotMap) -> list[int]:
        totals = (
            slot_map.with_slots(self._records)
            .groupBy("virtual_slot")
            .agg(F.sum("size"))
        )
        sizes = dict(collect_bounded(totals, len(slot_map.shards), "slots"))
        return [sizes.get(slot, 0) for slot in range(len(slot_map.shards))]

    def _texts_above(self, target_bytes: float, slots: Sequence[int]) -> list[int]:
        """Return the hashes of the skewed texts in ``slots`` that need salting."""
        records = self._previous.with_slots(self._records).filter(
            F.col("virtual_slot").isin(slots)
        )
        groups = records.filter(F.col("size") <= target_bytes).groupBy("text_hash")
        skewed = groups.agg(F.sum("size").alias("size")).filter(
            F.col("size") > target_bytes
        )
        return [
            row.text_hash
            for row in collect_bounded(skewed, self._n_shards, "heavy texts")
        ]


def _row_identity_columns() -> list[Column]:
    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    return [text_hash, F.monotonically_increasing_id().alias("row")]
