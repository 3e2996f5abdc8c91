"""A snapshot of the share register, and the flattened views that the analyses build on."""

import hashlib
import os
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform, try_sum

from stakebook.functions.fractions import wide_sum
from stakebook.functions.lots import lot_to_json, parse_lot
from stakebook.operators.groups import lookup_join
from stakebook.operators.sieves import Sieve
from stakebook.sources import files, partitions
from stakebook.sources.buckets import read_bucketed
from stakebook.sources.partitions import Partitions
from stakebook.sources.schemas import (
    BUCKET_KEYS,
    COLUMNS,
    ENTITY_KINDS,
    INCOMING_TABLES,
    LEDGER_TABLES,
    LEDGERS,
    STORED_TABLES,
    LengthLimits,
    get_key_column,
    get_schema_ddl,
)
from stakebook.sources.scratch import stage_counted
from stakebook.sources.versions import (
    MANIFEST_FILE,
    Version,
    get_version_folder,
    iter_versions,
)

# A Parquet row group is read by a single task, and writers commonly use this row group size.
_ROW_GROUP_BYTES = 128 << 20

_SQL_VIEWS = ("companies", "seats", "industry_members", "lots", "long_lots", "holdings")

# Maps each raw table to the table that stores its rows in a loaded register.
_LOADED_TABLE_NAMES = {
    **dict.fromkeys(ENTITY_KINDS, "entities"),
    "portfolios": "typed_portfolios",
}


def explode_portfolios(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode ``company_wise_shares`` into one row per element, retaining ``keep_columns``.

    Adds ``element_no`` (1-based), ``element_text``, ``company_id``, ``shares`` and ``problem``.
    """
    elements_df = df.selectExpr(
        *keep_columns, "posexplode(company_wise_shares) AS (place, element_text)"
    )
    parsed_df = elements_df.withColumn("lot", parse_lot("element_text"))
    # Filters are not pushed down through a generator, so they do not re-evaluate the parsing.
    return parsed_df.selectExpr(
        *keep_columns, "place + 1 AS element_no", "element_text", "inline(array(lot))"
    )


@dataclass(frozen=True, eq=False)
class Register:
    """An immutable snapshot of the six stored tables and the incoming feeds, read lazily."""

    spark: SparkSession
    locations: Mapping[str, str] = field(default_factory=dict)
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    limits: LengthLimits = LengthLimits()
    folder: str | None = None
    staged_lots: DataFrame | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        incoming: str | None = None,
        number: int | None = None,
    ) -> "Register":
        """Open a folder of ``<table>.parquet`` files, a single version, or a folder of versions.

        In a folder of versions, ``number`` selects the version and defaults to the latest. Feeds
        are read from ``incoming`` if given, otherwise from ``folder``.
        """
        folder = files.qualify_path(spark, str(folder))
        feeds_folder = files.qualify_path(spark, str(incoming)) if incoming else folder
        folder = folder if number is None else get_version_folder(folder, number)
        has_manifest = files.exists(spark, f"{folder}/{MANIFEST_FILE}")
        if number is not None and not has_manifest:
            raise FileNotFoundError(f"there is no {folder}")
        version = (
            Version.open(spark, folder)
            if has_manifest
            else next(iter_versions(spark, folder), None)
        )
        raw_locations = {table: f"{folder}/{table}.parquet" for table in STORED_TABLES}
        feed_locations = {
            table: f"{feeds_folder}/{table}.parquet" for table in INCOMING_TABLES
        }
        locations = {
            **feed_locations,
            **(version.locations if version else raw_locations),
        }
        return cls(spark, locations, folder=folder)

    @classmethod
    def from_rows(
        cls, spark: SparkSession, **table_rows: Iterable[Sequence]
    ) -> "Register":
        """Create a register from literal rows, keyed by table name. Omitted tables are empty."""
        frames = {
            name: spark.createDataFrame(list(table_rows[name]), get_schema_ddl(name))
            for name in table_rows
        }
        for name in {*STORED_TABLES, *INCOMING_TABLES} - set(table_rows):
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {column}"
                for column, dtype in COLUMNS[name].items()
            )
            frames[name] = spark.range(0).selectExpr(*null_exprs)
        return cls(spark, frames=frames)

    def with_tables(self, **frames: DataFrame) -> "Register":
        """Return a copy with the named tables replaced by the given DataFrames."""
        return replace(self, frames={**self.frames, **frames}, staged_lots=None)

    def with_limits(self, limits: LengthLimits) -> "Register":
        """Return a copy that uses different length limits for validation."""
        return replace(self, limits=limits)

    def with_staged_lots(self) -> tuple["Register", int]:
        """Return the register with its JSON lots parsed once, and the malformed element count."""
        if self._kept_as("portfolios") != "portfolios":
            return self, 0
        elements_df, malformed_count = stage_counted(
            explode_portfolios(self.portfolios, "owner_id").drop("element_text"),
            where="problem IS NOT NULL",
        )
        lots_df = elements_df.filter("problem IS NULL").drop("problem")
        return replace(self, staged_lots=lots_df), malformed_count

    def table(self, name: str) -> DataFrame:
        """Return all rows of a table or feed, with its declared schema."""
        if name in self.frames:
            return self.frames[name]
        physical_name = self._kept_as(name)
        df = self._scan(physical_name)
        if physical_name == name:
            return df
        if physical_name == "entities":
            entity_df = df.filter(col("entity_kind") == ENTITY_KINDS[name])
            return entity_df.select(df.columns[: len(COLUMNS[name])]).toDF(
                *COLUMNS[name]
            )
        json_lots = transform(
            "lots", lambda lot: lot_to_json(lot["company_id"], lot["shares"])
        )
        return df.select("owner_id", json_lots.alias("company_wise_shares"))

    def _scan(self, name: str) -> DataFrame:
        if name in BUCKET_KEYS:
            return read_bucketed(self.spark, self.locations[name], get_schema_ddl(name))
        if table_partitions := self.partitions_of(name):
            return table_partitions.read(self.spark, get_schema_ddl(name))
        return self.spark.read.schema(get_schema_ddl(name)).parquet(
            self.locations[name]
        )

    def partitions_of(self, name: str) -> Partitions | None:
        """Return a table's hash partitions, or None if it is not hash-partitioned."""
        location = self.location_of(name) or ""
        if not location.endswith(partitions.PARTITIONED_SUFFIX):
            return None
        return Partitions.open(self.spark, location)

    def size_of(self, name: str) -> int:
        """Estimate a table's size on disk in bytes. Return 0 if it was supplied as a DataFrame."""
        if table_partitions := self.partitions_of(name):
            return table_partitions.size
        return (
            0
            if name in self.frames
            else files.size_of(self.spark, self.location_of(name))
        )

    def spread_table(self, name: str) -> DataFrame:
        """Like ``table``, but repartition JSON portfolios if too few row groups limit parallelism."""
        df = self.table(name)
        if name != "portfolios" or name in self.frames or name not in self.locations:
            return df
        estimated_row_groups = self.size_of(name) / _ROW_GROUP_BYTES
        min_parallelism = self.spark.sparkContext.defaultParallelism / 2
        if (
            estimated_row_groups >= min_parallelism
            or len(df.inputFiles()) >= min_parallelism
        ):
            return df
        return df.repartition("owner_id")

    def ledger(self, feed: str) -> DataFrame | None:
        """Return the ids of the feed rows already processed, or None if there is no ledger."""
        return (
            self.table(LEDGERS[feed]) if LEDGERS.get(feed) in self.locations else None
        )

    def pending(self, feed: str, df: DataFrame | None = None) -> DataFrame:
        """Return the rows of ``df`` (by default, the whole feed) not yet processed."""
        df = self.table(feed) if df is None else df
        ledger_df = self.ledger(feed)
        if ledger_df is None:
            return df
        return lookup_join(
            df, ledger_df, get_key_column(LEDGERS[feed]), "left_anti"
        ).select(df.columns)

    def create_views(self, prefix: str = "") -> None:
        """Register the stored tables and the main flattened views as temporary SQL views."""
        for name in STORED_TABLES:
            self.table(name).createOrReplaceTempView(prefix + name)
        for name in _SQL_VIEWS:
            getattr(self, name).createOrReplaceTempView(prefix + name)

    def _kept_as(self, name: str) -> str:
        if name in self.frames or name in self.locations:
            return name
        if _LOADED_TABLE_NAMES.get(name) not in self.locations:
            raise KeyError(f"this register has no table {name}")
        return _LOADED_TABLE_NAMES[name]

    def location_of(self, name: str) -> str | None:
        """Return a table's storage path, or None if it was supplied as a DataFrame."""
        return None if name in self.frames else self.locations[self._kept_as(name)]

    def stored_locations(self) -> dict[str, str]:
        """Return the paths of the stored tables and ledgers, for a new version to inherit."""
        stored_names = {
            *STORED_TABLES,
            *_LOADED_TABLE_NAMES.values(),
            *BUCKET_KEYS,
            *LEDGER_TABLES,
        }
        return {
            name: path for name, path in self.locations.items() if name in stored_names
        }

    def change_id(self, job_name: str, tables: Iterable[str]) -> str | None:
        """Return an idempotency key for running a job on the current files of ``tables``.

        Returns None if any of the tables was supplied as a DataFrame.
        """
        paths = {self.location_of(name) for name in tables}
        if None in paths:
            return None
        input_state = self.limits, sorted(paths), files.fingerprint(self.spark, paths)
        return f"{job_name}:{hashlib.sha256(repr(input_state).encode()).hexdigest()}"

    @cached_property
    def persons(self) -> DataFrame:
        """``person_id, person_name``."""
        return self.table("persons")

    @cached_property
    def boards(self) -> DataFrame:
        """``company_id, company_name, num_shares, person_ids`` for companies with a board."""
        return self.table("board_companies")

    @cached_property
    def prices(self) -> DataFrame:
        """``company_id, share_price``."""
        return self.table("share_prices")

    @cached_property
    def companies(self) -> DataFrame:
        """``company_id, company_name, num_shares``, preferring the board row for ids in both tables."""
        boards_df = self.boards.drop("person_ids")
        plain_df = self.table("plain_companies").join(
            boards_df, "company_id", "left_anti"
        )
        return boards_df.unionByName(plain_df)

    @cached_property
    def issuers(self) -> DataFrame:
        """``company_id, num_shares`` where ``num_shares > 0``, so ownership fractions are defined."""
        return self.companies.filter("num_shares > 0").drop("company_name")

    def person_ids(self, alias: str = "person_id") -> DataFrame:
        """Return the person ids, aliased to match a join key."""
        return self.persons.selectExpr(f"person_id AS {alias}")

    def company_ids(self, alias: str = "company_id") -> DataFrame:
        """Return ids from both company tables, for semi and anti joins. May contain duplicates."""
        plain_ids_df = self.table("plain_companies").select("company_id")
        return self.boards.selectExpr(f"company_id AS {alias}").union(plain_ids_df)

    def owner_ids(self, alias: str = "owner_id") -> DataFrame:
        """Return the person and company ids, for semi and anti joins."""
        return self.person_ids(alias).union(self.company_ids(alias))

    @cached_property
    def seats(self) -> DataFrame:
        """``company_id, seat_no, person_id`` for every filled board seat, including duplicates."""
        return (
            self.boards.selectExpr(
                "company_id", "posexplode(person_ids) AS (place, person_id)"
            )
            .filter("person_id IS NOT NULL")
            .selectExpr("company_id", "place + 1 AS seat_no", "person_id")
        )

    @cached_property
    def directorships(self) -> DataFrame:
        """``company_id, company_name, num_shares, person_id``, one row per board and director."""
        return self.boards.selectExpr(
            "company_id",
            "company_name",
            "num_shares",
            "explode(array_distinct(person_ids)) AS person_id",
        ).filter("person_id IS NOT NULL")

    @cached_property
    def director_lists(self) -> DataFrame:
        """``company_id, directors``: the distinct non-null person ids on each board."""
        return self.boards.selectExpr(
            "company_id", "array_except(person_ids, array(string(NULL))) AS directors"
        )

    @cached_property
    def industry_lists(self) -> DataFrame:
        """``company_id, industries``: the distinct non-null names. Includes unknown companies."""
        return self.table("company_industries").selectExpr(
            "company_id",
            "array_except(industry_names, array(string(NULL))) AS industries",
        )

    @cached_property
    def industry_members(self) -> DataFrame:
        """``company_id, company_name, num_shares, industry``, one row per company and industry."""
        return self.companies.join(self.industry_lists, "company_id").selectExpr(
            "company_id",
            "company_name",
            "num_shares",
            "explode(industries) AS industry",
        )

    @cached_property
    def portfolios(self) -> DataFrame:
        """``owner_id, company_wise_shares``."""
        return self.spread_table("portfolios")

    @cached_property
    def lots(self) -> DataFrame:
        """``owner_id, element_no, company_id, shares`` for every well-formed portfolio element."""
        return self.lots_of(None)

    def lots_of(self, owner_ids: DataFrame | Sieve | None) -> DataFrame:
        """Return the lots of the given owners (all if None), filtering before parsing any JSON.

        For a small subset of owners, pass a ``Sieve`` to avoid shuffling the other owners' rows.
        """

        def filter_by_owner(df: DataFrame) -> DataFrame:
            if isinstance(owner_ids, Sieve):
                return owner_ids.matching(df, "owner_id")
            return (
                df if owner_ids is None else df.join(owner_ids, "owner_id", "left_semi")
            )

        if self.staged_lots is not None:
            return filter_by_owner(self.staged_lots)
        if self._kept_as("portfolios") == "typed_portfolios":
            return filter_by_owner(self.table("typed_portfolios")).selectExpr(
                "owner_id", "inline(lots)"
            )
        elements_df = explode_portfolios(filter_by_owner(self.portfolios), "owner_id")
        return elements_df.filter("problem IS NULL").drop("element_text", "problem")

    @cached_property
    def personal_lots(self) -> DataFrame:
        """The lots owned by persons."""
        return self.lots_of(self.person_ids("owner_id"))

    @cached_property
    def corporate_lots(self) -> DataFrame:
        """The lots owned by companies."""
        return self.lots_of(self.company_ids("owner_id"))

    @cached_property
    def directors_lots(self) -> DataFrame:
        """The lots owned by directors of any company."""
        return self.lots_of(self.seats.selectExpr("person_id AS owner_id").distinct())

    @property
    def lots_for_seats(self) -> DataFrame:
        """A superset of directors' lots in their own companies, optimized for joining to ``seats``.

        A loaded register has all lots bucketed by company and owner, which avoids a shuffle.
        Staged lots are pre-filtered, since few of them match a seat.
        """
        if self.staged_lots is not None:
            seat_filter = Sieve.of(
                self.seats.select("company_id", "person_id"), self.seats.count()
            )
            return seat_filter.sift(self.staged_lots, "company_id", "owner_id")
        has_typed_lots = (
            "typed_lots" in self.locations
            and self._kept_as("portfolios") != "portfolios"
        )
        return self.table("typed_lots") if has_typed_lots else self.directors_lots

    @cached_property
    def long_lots(self) -> DataFrame:
        """The lots with positive shares. Analyses ignore short lots rather than netting them."""
        return self.lots.filter("shares > 0")

    @cached_property
    def holdings(self) -> DataFrame:
        """``owner_id, company_id, shares``: the sum of each owner's long lots in each company.

        Sums that overflow 64 bits are null, so jobs that compare or add them use ``wide_holdings``.
        """
        total_shares = try_sum("shares").alias("shares")
        return self.long_lots.groupBy("owner_id", "company_id").agg(total_shares)

    @cached_property
    def wide_holdings(self) -> DataFrame:
        """Like ``holdings``, but summed as decimals to prevent overflow."""
        return self.long_lots.groupBy("owner_id", "company_id").agg(wide_sum("shares"))


Source = str | os.PathLike | Register


def open_register(spark: SparkSession, source: Source) -> Register:
    """Return ``source`` if it is already a register, otherwise read the register at that path."""
    return source if isinstance(source, Register) else Register.read(spark, source)
