"""Zones of the lake (raw, trusted, refined), table writes and the catalog.

A plain table is one Parquet folder, replaced as a whole.  A partitioned table keeps every
write of a partition in a folder of its own, and a manifest names the folders that are
live, with the table's columns.  A write commits by adding the next manifest, so readers see
all of it or nothing, and partitions that its rows no longer fill are gone.  A table has
one writer at a time.  Replaced partitions stay on disk, unread.

Tables are read back from storage after writing, which cuts the lineage and makes
a downstream step independent of executors lost before the write finished.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.functions.paths import snapshot_path
from cinelake.session import scratch_folder
from cinelake.sources import files

#: Innermost folder level of partitioned tables: one folder per write.
VERSION = "write_id"


@dataclass(frozen=True)
class Manifest:
    """One state of a table: its columns, partition columns and live partition folders, and what its writer notes about it."""

    number: int
    schema: T.StructType
    partition_by: list[str]
    folders: list[str]
    facts: dict


def partition(columns: list[str], values: tuple) -> str:
    """Folder of a partition within its table."""
    return "/".join(f"{c}={v}" for c, v in zip(columns, values, strict=True))


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    root: str

    def path(self, zone: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{zone}/{table}"

    def raw_snapshot_path(self, dataset: str, day: dt.date) -> str:
        """``<root>/raw/<dataset>/yyyy/MM/dd``."""
        return snapshot_path(f"{self.root.rstrip('/')}/raw/{dataset}", day)

    def write(self, df: DataFrame, zone: str, table: str, partition_by: list[str] | None = None,
              replaces: Iterable[tuple] | None = None) -> DataFrame:
        """Replace a table and return it read back.

        With ``replaces`` (values of the partition columns) only those partitions of a partitioned
        table are replaced, also by nothing where ``df`` has no rows for them, and all others stay.
        """
        path = self.path(zone, table)
        if not partition_by:
            df.write.mode("overwrite").parquet(path)
            # The written schema is known, so reading back needs no footer scan.
            return self.spark.read.schema(df.schema).parquet(path)
        self.publish(self.stage(df, zone, table, partition_by), df.schema, partition_by, zone, table, replaces)
        return self.read(zone, table)

    def stage(self, df: DataFrame, zone: str, table: str, partition_by: list[str]) -> list[str]:
        """Write partitions of a table without making them live; returns their folders for :meth:`publish`."""
        path, write_id = self.path(zone, table), f"w{uuid.uuid4().hex}"
        # Rows of one partition meet in few tasks, large partitions in several, so files stay few.
        rows = df.hint("rebalance", *partition_by).withColumn(VERSION, F.lit(write_id))
        rows.write.mode("append").partitionBy(*partition_by, VERSION).parquet(path)
        written = files.matching(self.spark, f"{path}/{'*/' * len(partition_by)}{VERSION}={write_id}")
        return sorted("/".join(f.rstrip("/").split("/")[-len(partition_by) - 1 :]) for f in written)

    def publish(self, folders: list[str], schema: T.StructType, partition_by: list[str], zone: str, table: str,
                replaces: Iterable[tuple] | None = None, facts: dict | None = None) -> None:
        """Make staged partitions live in one step, in place of the partitions ``replaces`` or of all."""
        before = self.manifest(zone, table)
        gone = {partition(partition_by, values) for values in replaces or ()}
        kept = [f for f in before.folders if f.rsplit("/", 1)[0] not in gone] if before and replaces is not None else []
        state = Manifest(before.number + 1 if before else 1, schema, partition_by, sorted({*kept, *folders}), facts or {})
        text = json.dumps(vars(state) | {"schema": schema.jsonValue()})
        files.write_text(self.spark, f"{self.path(zone, table)}/_manifests/{state.number:012d}.json", text)

    def write_date(self, df: DataFrame, zone: str, table: str, day: dt.date, column: str = "ingest_date") -> DataFrame:
        """Replace one date of a table partitioned by date, even when the new frame for that date is empty."""
        return self.write(df.withColumn(column, F.lit(day)), zone, table, [column], replaces=[(day,)])

    def drop(self, zone: str, table: str, replaces: Iterable[tuple]) -> None:
        """Take partitions out of a table; those that it does not have, or no table at all, change nothing."""
        before = self.manifest(zone, table)
        gone = set(replaces)
        if before and {partition(before.partition_by, v) for v in gone} & {f.rsplit("/", 1)[0] for f in before.folders}:
            self.publish([], before.schema, before.partition_by, zone, table, gone, before.facts)

    def manifest(self, zone: str, table: str) -> Manifest | None:
        """The newest manifest of a partitioned table."""
        found = files.matching(self.spark, f"{self.path(zone, table)}/_manifests/*.json")
        if not found:
            return None
        state = json.loads(files.read_text(self.spark, max(found)))
        return Manifest(state["number"], T.StructType.fromJson(state["schema"]), state["partition_by"], state["folders"], state["facts"])

    def read(self, zone: str, table: str, folders: list[str] | None = None) -> DataFrame:
        """A table; of a partitioned one the live partitions, or the ``folders`` given, with columns in the order of writing."""
        path, state = self.path(zone, table), self.manifest(zone, table)
        if state is None:
            return self.spark.read.parquet(path)
        folders = state.folders if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], state.schema)
        reader = self.spark.read.option("basePath", path).schema(T.StructType([*state.schema, T.StructField(VERSION, T.StringType())]))
        return reader.parquet(*(f"{path}/{f}" for f in folders)).select(*(f"`{c}`" for c in state.schema.names))

    def read_date(self, zone: str, table: str, day: dt.date, column: str = "ingest_date") -> DataFrame:
        """One dated snapshot of a partitioned table; the date filter prunes partitions at planning."""
        return self.read(zone, table).where(F.col(column) == F.lit(day))

    def register(self, database: str, name: str, zone: str, table: str) -> str:
        """Register an external Parquet table with its live partitions; returns the qualified name."""
        qualified, path, state = f"{database}.{name}", self.path(zone, table), self.manifest(zone, table)
        quoted = lambda text: "'" + str(text).replace("\\", "\\\\").replace("'", "\\'") + "'"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        schema = state.schema if state else self.read(zone, table).schema
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        parts = f"PARTITIONED BY ({', '.join(state.partition_by)})" if state else ""
        self.spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet {parts} LOCATION {quoted(path)}")
        if state and state.folders:
            values = lambda folder: ", ".join(f"{c}={quoted(v)}" for c, v in (p.split("=", 1) for p in folder.split("/")[:-1]))
            added = " ".join(f"PARTITION ({values(f)}) LOCATION {quoted(f'{path}/{f}')}" for f in state.folders)
            self.spark.sql(f"ALTER TABLE {qualified} ADD {added}")
        return qualified


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to a fresh folder of the shared checkpoint area and read it back.

    This cuts the lineage, survives lost executors and lets later scans read only
    the columns they use.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_counts(spark: SparkSession, tables: list[tuple[str, str]]) -> DataFrame:
    """Row count of each registered ``(database, table)`` through its catalog name, in one job."""
    parts = [
        spark.table(f"{db}.{name}").agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(db).alias("database"), F.lit(name).alias("table_name"), "n_rows")
        for db, name in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_concurrently(tasks: list[Callable[[], object]], max_workers: int = 8) -> list:
    """Run independent actions (writes, registrations) as concurrent Spark jobs; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
