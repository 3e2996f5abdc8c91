"""Bucketed, sorted Spark tables stored in a plain directory rather than in a metastore.

Joins and aggregations on the bucket columns read these tables without a shuffle. Spark only gets
bucketing information from a catalog, so the directory holds a metadata file and is registered in
the session catalog only while being written or opened. Other readers see ordinary Parquet.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stakebook.sources import files

BUCKET_BYTES = 256 << 20

_BUCKET_METADATA_FILE = "_buckets.json"


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop it on exit, leaving its files intact."""
    table_name = f"stakebook_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class Bucketed:
    """An output of about ``size`` bytes, bucketed by ``keys`` with one sorted file per bucket."""

    rows: DataFrame
    keys: Sequence[str]
    size: int

    suffix = ".parquet"

    def write_to(self, path: str) -> None:
        spark = self.rows.sparkSession
        target_buckets = max(
            spark.sparkContext.defaultParallelism, math.ceil(self.size / BUCKET_BYTES)
        )
        num_buckets = min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        writer = self.rows.repartition(num_buckets, *self.keys).write.bucketBy(
            num_buckets, *self.keys
        )
        with _temporary_external_table(spark) as table_name:
            writer.sortBy(*self.keys).saveAsTable(
                table_name, format="parquet", path=path
            )
        files.write_json(
            spark,
            f"{path}/{_BUCKET_METADATA_FILE}",
            {"count": num_buckets, "keys": list(self.keys)},
        )


def read_bucketed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory, using its bucket metadata if present."""
    if not files.exists(spark, f"{path}/{_BUCKET_METADATA_FILE}"):
        return spark.read.schema(schema).parquet(path)
    metadata = files.read_json(spark, f"{path}/{_BUCKET_METADATA_FILE}")
    bucket_columns = ", ".join(metadata["keys"])
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_external_table(spark) as table_name:
        spark.sql(f"""CREATE TABLE {table_name} ({schema}) USING parquet
                      CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {metadata["count"]} BUCKETS
                      LOCATION '{escaped_path}'""")
        return spark.table(table_name)
