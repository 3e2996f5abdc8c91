"""Parquet streaming sinks with exactly-once writes and one directory per micro-batch."""

from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright

from stakebook.operators.groups import get_latest_records, lookup_join, union_all
from stakebook.session import session_setting
from stakebook.sources import files
from stakebook.sources.scratch import stage
from stakebook.sources.versions import draft_of

SNAPSHOT_EVERY = 16

_GROUP_BITS = 10
_MOST_SOUGHT = 1 << 15
_MAX_IN_LIST_LENGTH = 128
_IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"
_PAGE_ROWS = 1024
_COMPACTION_TIERS = ("batch", *(f"merged{level}" for level in range(1, 8)))


def _bucket_filter_sql(buckets: Sequence[int]) -> str:
    """Build a binary-search predicate over ascending ``buckets`` that supports Parquet pushdown."""
    if len(buckets) <= _MAX_IN_LIST_LENGTH:
        return f"_bucket IN ({', '.join(map(str, buckets))})" if buckets else "false"
    mid = len(buckets) // 2
    lower_sql = _bucket_filter_sql(buckets[:mid])
    upper_sql = _bucket_filter_sql(buckets[mid:])
    return f"(_bucket < {buckets[mid]} AND {lower_sql} OR _bucket >= {buckets[mid]} AND {upper_sql})"


class BucketLayout:
    """A hash-bucketed layout for tables that micro-batches look up by key.

    A key's bucket is its full 32-bit hash. Rows are sorted by bucket and written in small Parquet
    pages, so page statistics let a scan read about one page per key regardless of table size.
    """

    LAYOUT = "32-bit buckets"

    def __init__(self, *key: str):
        self.key = list(key)
        self._bucket = F.hash(*key).alias("_bucket")

    def write(self, rows: DataFrame, path: str) -> None:
        # Adjacent buckets go to the same file, but a hot key is rebalanced across several tasks.
        bucket_group = shiftright(self._bucket, 32 - _GROUP_BITS).alias("_group")
        rebalanced_df = (
            rows.drop("_bucket")
            .select("*", self._bucket, bucket_group)
            .hint("rebalance", "_group")
        )
        writer = rebalanced_df.drop("_group").sortWithinPartitions("_bucket").write
        # Disable dictionary encoding, or Parquet would rescan the dictionary for each filter value.
        writer = writer.option("parquet.enable.dictionary#_bucket", False)
        writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(path)

    def nearby(self, bucketed_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Prune a scan of this layout to the buckets of ``keys_df``, unless there are too many."""
        bucket_rows = keys_df.select(self._bucket).distinct().take(_MOST_SOUGHT + 1)
        if len(bucket_rows) > _MOST_SOUGHT:
            return bucketed_df
        return bucketed_df.filter(
            _bucket_filter_sql(sorted(bucket for (bucket,) in bucket_rows))
        )

    def matching(self, bucketed_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Semi-join a scan of this layout with ``keys_df`` and materialize the result."""
        # IN lists longer than this threshold are pushed down to Parquet only as a min/max range.
        with session_setting(
            bucketed_df.sparkSession, _IN_FILTER_THRESHOLD_KEY, str(_MAX_IN_LIST_LENGTH)
        ):
            pruned_df = self.nearby(bucketed_df, keys_df).drop("_bucket")
            return stage(
                lookup_join(
                    pruned_df,
                    keys_df.select(self.key).distinct(),
                    self.key,
                    "left_semi",
                )
            )


class LogTable:
    """An append-only table written one micro-batch at a time."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        # Each table has a single writer, so the directory listing can be cached.
        self._names: list[str] | None = None

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch idempotently, skipping the write if it was committed before a restart."""
        if files.exists(self.spark, self._path("batch", batch_id)):
            # Spark commits streaming state only for batches that are fully consumed.
            rows.write.format("noop").mode("append").save()
        else:
            self._add("batch", batch_id, rows)

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        if not self._ids("batch"):
            return self._scan()
        return self._scan(f"{self.folder}/batch-*")

    def _path(self, kind: str, batch_id: int) -> str:
        return f"{self.folder}/{kind}-{batch_id:010d}"

    def _add(self, kind: str, batch_id: int, rows: DataFrame) -> None:
        names = self._listing()
        path = self._path(kind, batch_id)
        with draft_of(self.spark, path) as temp_path:
            self._save(rows, temp_path)
        self._names = [*names, path.rpartition("/")[2]]

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _listing(self) -> list[str]:
        return self._names or files.list_names(self.spark, self.folder, "[a-z]*-*")

    def _ids(self, kind: str, before: int | None = None) -> list[int]:
        batch_ids = (
            int(name.partition("-")[2])
            for name in self._listing()
            if name.startswith(f"{kind}-")
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)


class IndexedLog(LogTable):
    """An append-only table that supports key lookups without a full scan.

    Compaction is tiered: every ``SNAPSHOT_EVERY`` directories in a tier are merged into one in the
    next. The number of directories a lookup opens thus grows logarithmically with the batch count.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, buckets: BucketLayout
    ):
        super().__init__(spark, folder, f"{schema}, _bucket int")
        self.buckets = buckets

    def write(self, batch_id: int, rows: DataFrame) -> None:
        super().write(batch_id, rows)
        for tier, next_tier in pairwise(_COMPACTION_TIERS):
            if len(paths := self._unmerged()[tier]) >= SNAPSHOT_EVERY:
                self._add(next_tier, batch_id, self._scan(*paths))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``."""
        return self.buckets.matching(
            self._scan(*chain(*self._unmerged().values())), keys_df
        )

    def _save(self, rows: DataFrame, path: str) -> None:
        self.buckets.write(rows, path)

    def _unmerged(self) -> dict[str, list[str]]:
        """Return each tier's uncompacted directories, which together hold every row exactly once."""
        paths_by_tier, max_covered_id = {}, -1
        for tier in reversed(_COMPACTION_TIERS):
            batch_ids = [
                batch_id for batch_id in self._ids(tier) if batch_id > max_covered_id
            ]
            paths_by_tier[tier], max_covered_id = [
                self._path(tier, batch_id) for batch_id in batch_ids
            ], max([max_covered_id, *batch_ids])
        return paths_by_tier


class KeyedTable(LogTable):
    """A merge-on-read table into which each micro-batch upserts rows by key.

    Each batch writes only the changed rows. A full snapshot is written every ``SNAPSHOT_EVERY``
    batches, so a reader never merges more than that many deltas.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ):
        super().__init__(spark, folder, schema)
        self.key = key

    def write(self, batch_id: int, rows: DataFrame) -> None:
        super().write(batch_id, rows)
        if len(self._parts(before=batch_id + 1)) > SNAPSHOT_EVERY:
            self._add("snapshot", batch_id, self.read(before=batch_id + 1))

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as of the start of batch ``before``."""
        paths = self._parts(before)
        if len(paths) <= 1:
            return self._scan(*paths)
        changes_df = union_all(
            self._scan(path).withColumn("_age", lit(version))
            for version, path in enumerate(paths[1:])
        )
        unchanged_df = self._scan(paths[0]).join(
            changes_df, list(self.key), "left_anti"
        )
        return (
            get_latest_records(changes_df, self.key, ["_age"])
            .drop("_age")
            .unionByName(unchanged_df)
        )

    def is_new(self, before: int | None = None) -> bool:
        """Return whether the table has no writes, optionally as of the start of batch ``before``."""
        return not self._parts(before)

    def _parts(self, before: int | None) -> list[str]:
        """Return the paths of the latest snapshot, if any, and all later batches, oldest first."""
        snapshot_ids = self._ids("snapshot", before)[-1:]
        delta_ids = [
            batch_id
            for batch_id in self._ids("batch", before)
            if not snapshot_ids or batch_id > snapshot_ids[0]
        ]
        return [self._path("snapshot", snapshot_id) for snapshot_id in snapshot_ids] + [
            self._path("batch", batch_id) for batch_id in delta_ids
        ]
