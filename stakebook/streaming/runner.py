"""Helpers for reading a feed as a stream and writing its micro-batches to tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from stakebook.sources import files
from stakebook.sources.register import Source, open_register
from stakebook.sources.schemas import STORED_TABLES, get_schema_ddl
from stakebook.sources.scratch import new_scratch_path, scratch_scope
from stakebook.sources.versions import draft_of, pin_input
from stakebook.streaming.tables import BucketLayout, IndexedLog, KeyedTable, LogTable

# State is unbounded without a watermark, so keep it on disk (RocksDB), off the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BATCH_BYTES_PER_CORE = 128 << 20


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch trigger and size settings. These do not affect results.

    ``every`` is a processing-time interval such as ``"1 minute"``; if unset, the job stops after
    processing all available data. ``files_per_batch`` replaces the default byte limit per batch.
    """

    every: str | None = None
    files_per_batch: int | None = None


def deduplicate_arrow_batches(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate ``df`` by ID within each Arrow batch. Only the ID column leaves the JVM."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def is_first_occurrence(ids: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(ids, ids), np.arange(len(ids), dtype=np.int32))

    return df.filter(
        arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(id_column)
    )


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Drop redelivered rows from a stream, no matter how late they arrive.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task. Deduplicating each
    Arrow batch before the shuffle keeps a burst of duplicates from stalling that task.
    """
    return deduplicate_arrow_batches(stream_df, id_column).dropDuplicates([id_column])


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any state store settings the session has not set."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob:
    """The register, output directory and trigger configuration of a streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output_dir: str | None,
        trigger_config: TriggerConfig,
    ):
        self.spark = spark
        self.register = open_register(spark, source)
        self.folder = files.qualify_path(
            spark, str(output_dir or new_scratch_path(spark))
        )
        self.pace = trigger_config

    def log_table(self, name: str, schema: str) -> LogTable:
        return LogTable(self.spark, f"{self.folder}/{name}", schema)

    def indexed_log(self, name: str, schema: str, buckets: BucketLayout) -> IndexedLog:
        return IndexedLog(self.spark, f"{self.folder}/{name}", schema, buckets)

    def pin_register(self) -> None:
        """Pin the output to the current state of the stored tables; refuse to resume if it changes.

        A stream that depends on stored holdings would otherwise mix two states, or double-count
        filings that have since been merged into the portfolios. Output indexed with a different
        bucket layout is also rejected, because lookups would miss rows.
        """
        fingerprint = self.register.change_id(
            f"stream with {BucketLayout.LAYOUT}", STORED_TABLES
        )
        pin_input(self.spark, self.folder, fingerprint)

    def index(self, name: str, df: DataFrame, buckets: BucketLayout) -> DataFrame:
        """Write ``df`` once as a bucketed index in the output directory and return a scan of it.

        ``df`` must be derived from the pinned register.
        """
        path = f"{self.folder}/_{name}/rows"
        if not files.exists(self.spark, path):
            with draft_of(self.spark, path) as temp_path:
                buckets.write(df, temp_path)
        return self.spark.read.schema(f"{df.schema.toDDL()}, _bucket int").parquet(path)

    def seed(self, name: str, df: DataFrame) -> DataFrame:
        """Return a stream that emits ``df``, derived from the pinned register, in the first batch.

        Used to initialize the state of a streaming aggregation with stored values.
        """
        path = f"{self.folder}/_{name}/rows"
        if not files.exists(self.spark, path):
            with draft_of(self.spark, path) as temp_path:
                df.write.parquet(temp_path)
        return self.spark.readStream.schema(df.schema).parquet(path)

    def keyed_table(self, name: str, schema: str, key: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key)

    def feed(self, name: str) -> DataFrame:
        """Read a feed as a stream, from either a directory of arriving files or a single file."""
        path = self.register.locations[name]
        if files.is_file(self.spark, path):
            # The file source requires a directory or a glob, so express a single file as a glob.
            parent_dir, _, file_name = path.rpartition("/")
            path = f"{parent_dir}/{{{file_name}}}"
        reader = self.spark.readStream.schema(get_schema_ddl(name))
        if self.pace.files_per_batch:
            return reader.option(
                "maxFilesPerTrigger", self.pace.files_per_batch
            ).parquet(path)
        batch_bytes = self.spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)

    def run(
        self, stream_df: DataFrame, batch_handler: Callable[[int, DataFrame], None]
    ) -> None:
        """Run the streaming query until it terminates.

        Calls ``batch_handler`` with each micro-batch's ID and its new or updated rows.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                batch_handler(batch_id, batch_df)

        interval = self.pace.every
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with _use_state_store_defaults(self.spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
