"""Tables hash-partitioned by key, so that a write rewrites only the affected partitions.

Each table is a ``<table>.parts`` folder. It contains a ``part=N`` folder of Parquet files for each
partition written by its version, and a partition map that locates the rest in earlier versions.

Copy-on-write would rewrite the whole table when the updated keys span all partitions. Such a write
can instead add a *delta layer* containing only its own rows. Layers are merged on read: for each
key, array columns are appended and other columns overwrite the earlier values.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from stakebook.sources import files

PARTITIONED_SUFFIX = ".parts"
PART_BYTES = 64 << 20
MIN_PARTITIONS = 8
# Limits the size of the partition map and the number of partition ids a write collects.
MAX_PARTITIONS = 1 << 16
# Limits the merge-on-read cost. A write that finds this many delta layers compacts them.
MOST_LAYERS = 32

_PARTITION_MAP_FILE = "_parts.json"
_MAX_GROWTH_FACTOR = 4


class PartitionLocation(NamedTuple):
    """A ``folder``, the ids of its active partitions (``parts``), and their approximate size each.

    ``layer`` is 0 for base partitions. Higher values are deltas applied on top of lower layers.
    """

    folder: str
    parts: list[int]
    part_bytes: int
    layer: int = 0


def _merge_layers(base_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Merge the delta layers into ``base_df``, using its first column as the join key."""
    (key, _), *value_dtypes = base_df.dtypes
    agg_exprs, merge_exprs = [F.max("layer")], []
    for name, dtype in value_dtypes:
        if dtype.startswith("array"):
            agg_sql = f"flatten(sort_array(collect_list(struct(layer, {name}))).{name})"
            merge_exprs.append(
                f"coalesce(concat({name}, _{name}), _{name}, {name}) AS {name}"
            )
        else:
            agg_sql = f"max_by({name}, layer)"
            merge_exprs.append(f"coalesce(_{name}, {name}) AS {name}")
        agg_exprs.append(expr(f"{agg_sql} AS _{name}"))
    return base_df.join(deltas_df.groupBy(key).agg(*agg_exprs), key, "full").selectExpr(
        key, *merge_exprs
    )


@dataclass(frozen=True)
class Partitions:
    """A table's partition count and the locations of its non-empty partitions."""

    count: int
    homes: Sequence[PartitionLocation] = ()

    @classmethod
    def for_size(cls, table_bytes: int) -> "Partitions":
        """Return an empty partition map with a partition count suited to ``table_bytes``."""
        return cls(
            min(
                max(MIN_PARTITIONS, math.ceil(table_bytes / PART_BYTES)), MAX_PARTITIONS
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Partitions":
        metadata = files.read_json(spark, f"{location}/{_PARTITION_MAP_FILE}")
        inherited = (PartitionLocation(**entry) for entry in metadata["inherited"])
        return cls(
            metadata["count"],
            [PartitionLocation(location, **metadata["written"]), *inherited],
        )

    @property
    def size(self) -> int:
        return sum(len(loc.parts) * loc.part_bytes for loc in self.homes)

    @property
    def outgrown(self) -> bool:
        """Whether the table has grown enough to need repartitioning."""
        return Partitions.for_size(self.size).count >= _MAX_GROWTH_FACTOR * self.count

    @property
    def folders(self) -> dict[int, tuple[str, ...]]:
        """A mapping from each partition id to the folders that store its data."""
        folders_by_part = defaultdict(tuple)
        for loc in self.homes:
            for part in loc.parts:
                folders_by_part[part] += (f"{loc.folder}/part={part}",)
        return dict(folders_by_part)

    @property
    def layers(self) -> list[PartitionLocation]:
        return [loc for loc in self.homes if loc.layer]

    def part_of(self, key: str) -> Column:
        return pmod(xxhash64(key), lit(self.count)).alias("part")

    def touched_by(self, keys: DataFrame) -> set[int]:
        """Return the partition ids for the values in the single-column DataFrame ``keys``."""
        return {
            part
            for (part,) in keys.select(self.part_of(*keys.columns)).distinct().collect()
        }

    def without(self, parts: Collection[int]) -> "Partitions":
        locations = (
            loc._replace(parts=[p for p in loc.parts if p not in parts])
            for loc in self.homes
        )
        return replace(self, homes=[loc for loc in locations if loc.parts])

    def only(self, parts: Collection[int]) -> "Partitions":
        return self.without(self.folders.keys() - parts)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        def scan(locations: Sequence[PartitionLocation], schema: str) -> DataFrame:
            folders = (
                f"{loc.folder}/part={part}" for loc in locations for part in loc.parts
            )
            return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)

        base_df = scan([loc for loc in self.homes if not loc.layer], schema)
        return (
            _merge_layers(base_df, scan(self.layers, f"{schema}, layer int"))
            if self.layers
            else base_df
        )


@dataclass(frozen=True)
class PartitionUpdate:
    """A table update that reuses the ``kept`` partitions and rewrites the others from ``rows``.

    If ``layer`` is above 0, the rows are written as a delta layer on top of ``kept`` instead.
    """

    rows: DataFrame
    key: str
    kept: Partitions
    layer: int = 0

    suffix = PARTITIONED_SUFFIX

    def write_to(self, folder: str) -> None:
        spark = self.rows.sparkSession
        partitioned_df = self.rows.select("*", self.kept.part_of(self.key)).hint(
            "rebalance", "part"
        )
        if self.layer:
            partitioned_df = partitioned_df.withColumn("layer", lit(self.layer))
        partitioned_df.sortWithinPartitions("part", self.key).write.partitionBy(
            "part"
        ).parquet(folder)
        folder_names = files.list_names(spark, folder, "part=*")
        parts = sorted(int(name.removeprefix("part=")) for name in folder_names)
        part_bytes = files.size_of(spark, folder) // max(len(parts), 1)
        written = {"parts": parts, "part_bytes": part_bytes, "layer": self.layer}
        inherited = [loc._asdict() for loc in self.kept.homes]
        metadata = {
            "count": self.kept.count,
            "written": written,
            "inherited": inherited,
        }
        files.write_json(spark, f"{folder}/{_PARTITION_MAP_FILE}", metadata)
