"""Shard documents through a fixed set of virtual slots.

A document's id permanently determines its slot. A small, versioned map assigns each slot to a
shard based on the slots' actual byte sizes. When the corpus drifts or the number of shards
changes, a new version of the map reassigns a few slots, and only their documents move.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    from_json,
    get,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stakebook.llm.tables import or_empty
from stakebook.operators.ordered import Sliced
from stakebook.sources import files
from stakebook.sources.scratch import stage
from stakebook.sources.versions import draft_of

VIRTUAL_SLOTS = 4096
RECORD_HEADER_BYTES = 8

_SKEW_FACTOR = 8
_MIN_SKEWED_ROWS = 1024


class SlotLoad(NamedTuple):
    rows: int = 0
    size: int = 0


def _virtual_slot(num_slots: int) -> Column:
    """Hash each row to a virtual slot by its id, or by its text if the id is null."""
    doc_id = col("doc_id").cast("long")
    key = xxhash64(doc_id, when(doc_id.isNull(), or_empty("text")))
    return pmod(key, lit(num_slots)).cast("int")


def _lookup_by_slot(values: Sequence[int], slot: Column) -> Column:
    return get(from_json(lit(str(list(values))), "array<long>"), slot)


@dataclass(frozen=True)
class SlotMap:
    """Versioned slot-to-shard map: ``owners[slot]`` is a shard from 0 to ``shards - 1``."""

    version: int
    shards: int
    owners: tuple[int, ...]

    @classmethod
    def balanced(cls, sizes: Sequence[int], num_shards: int) -> "SlotMap":
        """Build the first version of the map, balanced for the given slot sizes."""
        return cls(1, num_shards, tuple(_adopt([None] * len(sizes), sizes, num_shards)))

    def rebalanced(
        self, sizes: Sequence[int], num_shards: int, tolerance: float
    ) -> "SlotMap":
        """Return the next version with few slots reassigned, or this map if nothing changes."""
        owners = _adopt(
            [owner if owner < num_shards else None for owner in self.owners],
            sizes,
            num_shards,
        )
        owners = tuple(_rebalance_slots(owners, sizes, num_shards, tolerance))
        if (num_shards, owners) == (self.shards, self.owners):
            return self
        return SlotMap(self.version + 1, num_shards, owners)

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load a stored version, by default the latest. Return None if it does not exist."""
        names = files.list_names(
            spark, map_dir, f"version-{version:06d}" if version else "version-*"
        )
        if not names:
            return None
        stored = files.read_json(spark, f"{map_dir}/{names[-1]}/slots.json")
        return cls(stored["version"], stored["shards"], tuple(stored["owners"]))

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Publish this version atomically. An existing version is never overwritten."""
        with draft_of(spark, f"{map_dir}/version-{self.version:06d}") as staging_dir:
            files.write_json(spark, f"{staging_dir}/slots.json", vars(self))

    def shard_of(self, virtual_slot: Column) -> Column:
        return _lookup_by_slot(self.owners, virtual_slot).cast("int")


def _adopt(
    owners: list[int | None], sizes: Sequence[int], num_shards: int
) -> list[int]:
    """Assign each unassigned slot, largest first, to the least loaded shard.

    Empty slots go to the shard with the fewest slots, so that future documents also spread evenly.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    for weights in (sizes, [1] * len(sizes)):
        loads = [[0, shard] for shard in range(num_shards)]
        for owner, weight in zip(owners, weights):
            if owner is not None:
                loads[owner][0] += weight
        heapq.heapify(loads)
        unassigned = [
            slot for slot, owner in enumerate(owners) if owner is None and weights[slot]
        ]
        for slot in sorted(unassigned, key=weights.__getitem__, reverse=True):
            load, owners[slot] = loads[0]
            heapq.heapreplace(loads, [load + weights[slot], owners[slot]])
    return owners


def _rebalance_slots(
    owners: list[int], sizes: Sequence[int], num_shards: int, tolerance: float
) -> list[int]:
    """Move slots to the least loaded shard while shard loads differ by more than the tolerance."""
    shard_slots = [set() for _ in range(num_shards)]
    for slot, owner in enumerate(owners):
        shard_slots[owner].add(slot)
    loads = [sum(sizes[slot] for slot in slots) for slots in shard_slots]
    mean_load = sum(loads) / num_shards
    while True:
        recipient, *donors = sorted(range(num_shards), key=loads.__getitem__)
        for donor in reversed(donors):
            gap = loads[donor] - loads[recipient]
            movable = [slot for slot in shard_slots[donor] if 0 < sizes[slot] < gap]
            if gap > tolerance * mean_load and movable:
                break
        else:
            return owners
        target_size = min(loads[donor] - mean_load, gap / 2)
        _, slot = min((abs(sizes[slot] - target_size), slot) for slot in movable)
        shard_slots[donor].remove(slot)
        shard_slots[recipient].add(slot)
        owners[slot] = recipient
        loads[donor] -= sizes[slot]
        loads[recipient] += sizes[slot]


def _number_rows_within_slots(
    records: DataFrame, loads: Sequence[SlotLoad]
) -> DataFrame:
    """Add ``nth``, the 1-based row number within each slot.

    Slots skewed by a heavily duplicated id are sorted across multiple tasks.
    """
    sort_cols = ["doc_id", "text_crc32"]
    row_number = F.row_number().over(
        Window.partitionBy("virtual_slot").orderBy(*sort_cols)
    )
    skew_threshold = max(
        _MIN_SKEWED_ROWS, _SKEW_FACTOR * sum(load.rows for load in loads) / len(loads)
    )
    skewed_slots = [
        slot for slot, load in enumerate(loads) if load.rows > skew_threshold
    ]
    if not skewed_slots:
        return records.withColumn("nth", row_number)
    is_skewed = col("virtual_slot").isin(skewed_slots)
    skewed_rows = stage(
        records.filter(is_skewed).withColumn("repeat", monotonically_increasing_id())
    )
    numbered = Sliced.cut(
        skewed_rows, ["virtual_slot"], [*sort_cols, "repeat"]
    ).running_sum(nth=lit(1))
    return (
        records.filter(~is_skewed)
        .withColumn("nth", row_number)
        .unionByName(numbered.drop("repeat"))
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    map_dir: str,
    num_slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.02,
) -> DataFrame:
    """Return ``doc_id, size, text_crc32, virtual_slot, shard, position, map_version`` per row.

    The latest map in ``map_dir`` is reused while its shard sizes differ by at most ``tolerance``
    times their mean; otherwise a new version is saved. ``num_slots`` applies only to the first
    version. It should be at least 50 times ``num_shards``, and large enough for a single task to
    sort the ids of one slot.

    A record's size is the UTF-8 byte length of its text (0 if null) plus an 8-byte header.
    Positions are contiguous from 0 within each shard, ordered by virtual slot, id (nulls first)
    and checksum. Duplicate rows are adjacent; identical texts with different ids are distributed
    like any other rows. Records are never split and other columns are ignored. Empty input still
    creates a map but returns no rows.
    """
    spark = docs.sparkSession
    stored_map = SlotMap.load(spark, map_dir)
    num_slots = len(stored_map.owners) if stored_map else num_slots
    text_bytes = or_empty("text").cast("binary")
    records = stage(
        docs.select(
            "doc_id",
            (length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            _virtual_slot(num_slots).alias("virtual_slot"),
        )
    )
    loads = [SlotLoad()] * num_slots
    for slot, *load in (
        records.groupBy("virtual_slot").agg(count("*"), F.sum("size")).collect()
    ):
        loads[slot] = SlotLoad(*load)

    sizes = [load.size for load in loads]
    slot_map = (
        stored_map.rebalanced(sizes, num_shards, tolerance) if stored_map else None
    )
    slot_map = slot_map or SlotMap.balanced(sizes, num_shards)
    if slot_map != stored_map:
        slot_map.save(spark, map_dir)

    shard_row_counts = [0] * num_shards
    slot_offsets = []
    for owner, load in zip(slot_map.owners, loads):
        slot_offsets.append(shard_row_counts[owner])
        shard_row_counts[owner] += load.rows
    slot = col("virtual_slot")
    return _number_rows_within_slots(records, loads).select(
        *records.columns,
        slot_map.shard_of(slot).alias("shard"),
        (_lookup_by_slot(slot_offsets, slot) + col("nth") - 1).alias("position"),
        lit(slot_map.version).alias("map_version"),
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write each row as a ``record`` struct to a new Parquet table partitioned by ``shard``.

    Multiple tasks write each shard, each covering a range of its slots; rows with the same id can
    be split by input partition. Nulls, duplicates and extra columns are written unchanged. Empty
    input produces no shards.
    """
    slot = _virtual_slot(len(slot_map.owners))
    assigned = docs.select(
        slot_map.shard_of(slot).alias("shard"),
        slot.alias("virtual_slot"),
        struct("*").alias("record"),
        spark_partition_id().alias("origin"),
    )
    sort_cols = ["shard", "virtual_slot", "record.doc_id"]
    partitioned = assigned.repartitionByRange(*sort_cols, "origin").drop("origin")
    partitioned.sortWithinPartitions(*sort_cols).write.partitionBy("shard").parquet(
        path
    )
