"""Versioned table storage with atomic replacement.

Every write of a table goes to a fresh folder ``<root>/<layer>/<name>/v=<id>``.
A table becomes current only when a row naming that folder is appended to the
manifest, ``<root>/control/table_versions``; readers take the newest
manifest row per table. So:

* a failed or interrupted write is never visible, and the previous version
  stays readable while the new one is written;
* several tables can be switched together by appending their manifest rows
  in one write (one commit), which makes a whole refresh all-or-nothing;
* nothing is overwritten in place, and a job never deletes files;
* a table can be stored in parts, each in a folder of its own: a new version
  names new folders for the parts that changed and the old ones for the rest.

The manifest is a small append-only Parquet table: one row per committed
version. It stays in the shared storage the cluster uses, never on a
machine-local disk.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sinks.checkpoints import shared_folder

MANIFEST = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("max_batch_id", T.LongType()),
    T.StructField("load_time", T.TimestampNTZType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("commit_id", T.StringType()),
    T.StructField("data_mark", T.TimestampNTZType()),
    T.StructField("run_counts", T.MapType(T.LongType(), T.StructType([
        T.StructField(c, T.LongType()) for c in ("inserted", "changed", "ignored")]))),
    T.StructField("parts", T.MapType(T.StringType(), T.StructType([
        T.StructField("path", T.StringType()), T.StructField("row_count", T.LongType()),
        T.StructField("data_mark", T.TimestampNTZType())]))),
])
PART = "part"


class TableStore:
    """Tables of one warehouse under ``root`` (any Hadoop-compatible URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/control/table_versions"

    def _manifest(self) -> DataFrame | None:
        return _read_if_there(self.spark, self.manifest_path, MANIFEST)

    def versions(self) -> dict[str, dict]:
        """Current version per table: ``{name: {"path", "row_count", "max_batch_id", ...}}``.

        The manifest holds one row per committed version, a few per load, so
        its current rows are collected: one per table.
        """
        m = self._manifest()
        if m is None:
            return {}
        latest = m.groupBy("table_name").agg(
            F.max_by(F.struct(*[c for c in MANIFEST.fieldNames() if c != "table_name"]),
                     F.struct("committed_at", "commit_id")).alias("v")
        ).select("table_name", "v.*")
        return {r["table_name"]: r.asDict() for r in latest.collect()}

    def superseded(self) -> DataFrame:
        """Committed versions (``table_name``, ``path``, ``committed_at``) that no table reads any more.

        Nothing is deleted here; an operator can remove these folders once no
        running query uses them.
        """
        current = self.spark.createDataFrame([(path,) for v in self.versions().values() for path in _paths(v)], "path string")
        committed = self._manifest()
        if committed is None:
            committed = self.spark.createDataFrame([], MANIFEST)
        folders = F.when(F.isnull("parts"), F.array("path")).otherwise(F.transform(F.map_values("parts"), lambda p: p["path"]))
        committed = committed.withColumn("path", F.explode(folders)).groupBy("table_name", "path").agg(F.max("committed_at").alias("committed_at"))
        return committed.join(current, "path", "left_anti").select("table_name", "path", "committed_at")

    def exists(self, name: str) -> bool:
        return name in self.versions()

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current version of ``name``; an empty table of ``schema`` if there is none.

        Columns that merges keep for themselves (``_...``) are left out unless ``schema`` names them.
        """
        v = self.versions().get(name)
        if v is None and schema is None:
            raise KeyError(f"table {name} has no committed version")
        return self.read_version(v, schema)

    def read_version(self, version: dict | None, schema: T.StructType | None, parts: Iterable[str] | None = None) -> DataFrame:
        """A given version of a table, or only some of its ``parts``."""
        if version is None:
            return self.spark.createDataFrame([], schema)
        if parts is not None and version["parts"] is None:
            raise ValueError(f"the table at {version['path']} isn't stored in parts")
        paths = _paths(version) if parts is None else [version["parts"][p][0] for p in parts if p in version["parts"]]
        if schema is not None:
            return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        rows = self.spark.read.parquet(*paths)
        return rows.drop(*(c for c in rows.columns if c.startswith("_")))

    def write_parts(self, name: str, df: DataFrame, version: str | None, current: dict | None) -> dict:
        """Write the parts of ``name`` that ``df`` holds, by its column ``part``, beside the others of its ``current`` version.

        Every task writes a file for each part that it holds rows of, so these should lie together.
        Returns the manifest entry of the table with both, its rows, and its greatest ``version``.
        """
        path = self.write_version(name, df, [PART])
        mark = F.max(version) if version else F.lit(None)
        # the schema keeps part names as they are; else "007" would read as a number
        written = self.spark.read.schema(df.schema).parquet(path).groupBy(PART).agg(F.count("*"), mark.cast("timestamp_ntz")).collect()
        parts = {**(current["parts"] if current else {}), **{p: (f"{path}/{PART}={p}", n, m) for p, n, m in written}}
        marks = [m for _, _, m in parts.values() if m is not None]
        return {"table_name": name, "path": path, "parts": parts, "row_count": sum(n for _, n, _ in parts.values()),
                "data_mark": max(marks, default=None)}

    def applied_runs(self) -> dict[str, set[int]]:
        """The runs that each table's committed versions took in."""
        m = self._manifest()
        runs = [] if m is None else m.select("table_name", F.explode(F.map_keys("run_counts")).alias("run")).groupBy(
            "table_name").agg(F.collect_set("run").alias("runs")).collect()
        return {r["table_name"]: set(r["runs"]) for r in runs}

    def write_version(self, name: str, df: DataFrame, partition_by: Iterable[str] = ()) -> str:
        """Write ``df`` to a new, not yet current folder of ``name`` and return its path."""
        layer, _, table = name.rpartition(".")
        folder = f"{self.root}/{layer or 'default'}/{table}"
        path = f"{folder}/v={dt.datetime.now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        cols = list(partition_by)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(path)
        return path

    def commit(self, entries: list[dict], load_time: dt.datetime | None = None) -> dict[str, dict]:
        """Make written versions current, all in one manifest append, and return them as :meth:`versions` does.

        Each entry holds ``table_name``, ``path`` or ``parts`` and optionally ``row_count``,
        ``max_batch_id``, ``data_mark``, ``run_counts`` (rows inserted, changed and
        ignored by run) and ``parts`` (see :meth:`write_parts`).
        """
        now = dt.datetime.now()
        cid = uuid.uuid4().hex
        rows = [
            (e["table_name"], e.get("path"), e.get("row_count"), e.get("max_batch_id"),
             load_time or now, now, cid, e.get("data_mark"), e.get("run_counts"), e.get("parts"))
            for e in entries
        ]
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(
            self.manifest_path)
        self.point_catalog(entries)
        return {row[0]: dict(zip(MANIFEST.fieldNames()[1:], row[1:])) for row in rows}

    def point_catalog(self, entries: Iterable[dict]) -> None:
        """Point catalog tables of this warehouse at the versions just made current.

        SQL users then read the committed version through the catalog. Only
        tables whose catalog location lies under this store's root are moved,
        so warehouses sharing one session never re-point each other's tables.
        A table stored in parts has no one folder and becomes a view over them.
        """
        for e in entries:
            name = e["table_name"]
            if "." not in name or not self.spark.catalog.tableExists(name):
                continue
            location, view = (_described(self.spark, name, what) for what in ("Location", "View Text"))
            folder = f"{self.root}/{name.replace('.', '/')}/"
            if e.get("parts") and (_under(location, self.root) or view and folder in view):
                columns = ", ".join(f"`{c}`" for c in self.read_version(e, None).columns)
                folders = ",".join(path.removeprefix(folder) for path in _paths(e))
                if not view:
                    self.spark.sql(f"DROP TABLE {name}")  # it has a location, so this leaves all files
                self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{folder}{{{folders}}}`")
            elif not e.get("parts") and _under(location, self.root):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{e['path']}'")

    def replace(self, name: str, df: DataFrame, partition_by: Iterable[str] = (),
                max_batch_id: int | None = None, load_time: dt.datetime | None = None) -> int:
        """Write a new version of ``name`` and make it current; returns its row count."""
        path = self.write_version(name, df, partition_by)
        n = self.spark.read.parquet(path).count()
        self.commit([{"table_name": name, "path": path, "row_count": n,
                      "max_batch_id": max_batch_id}], load_time)
        return n

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an append-only table (logs), at ``<root>/<layer>/<name>``."""
        layer, _, table = name.rpartition(".")
        df.write.mode("append").parquet(f"{self.root}/{layer or 'default'}/{table}")

    def read_appended(self, name: str, schema: T.StructType) -> DataFrame:
        """An append-only table, or an empty one of ``schema``."""
        layer, _, table = name.rpartition(".")
        found = _read_if_there(self.spark, f"{self.root}/{layer or 'default'}/{table}", schema)
        return self.spark.createDataFrame([], schema) if found is None else found


def _read_if_there(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _plain(uri: str) -> str:
    """A local-file URI as a plain path; other URIs unchanged."""
    return re.sub(r"^file:/+", "/", uri).rstrip("/")


def _under(location: str | None, root: str) -> bool:
    if not location:
        return False
    loc, base = _plain(location), _plain(root)
    return loc == base or loc.startswith(base + "/")


def _paths(version: dict) -> list[str]:
    """The folders of a table's version."""
    return [version["path"]] if version.get("parts") is None else [p[0] for p in version["parts"].values()]


def _described(spark: SparkSession, name: str, what: str) -> str | None:
    row = (spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
           .filter(F.col("col_name") == what).first())
    return row["data_type"] if row else None


def default_root(spark: SparkSession, name: str = "ledgerflow") -> str:
    """A fresh warehouse folder in the session's shared storage."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
