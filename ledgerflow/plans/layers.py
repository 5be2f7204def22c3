"""Namespaces and typed tables of the warehouse in the Spark catalog.

Creates the ``bronze``, ``silver``, ``gold`` and ``control`` namespaces and
one typed, empty-or-current table per registry entry, idempotently
(``IF NOT EXISTS``). Each table points at a folder under the warehouse
root; every commit of the store re-points the tables it switches at the new
version, and :func:`point_to_current` catches up tables created later, so SQL
users always read the current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.schemas import BRONZE
from ledgerflow.sinks import control as C
from ledgerflow.sinks.store import TableStore

LAYERS = ("bronze", "silver", "gold", "control")


def registry_tables() -> dict[str, T.StructType]:
    """Every table of the registry with its schema, by qualified name."""
    from ledgerflow.plans.loads import bronze_schema

    tables = {f"bronze.{s.name}": bronze_schema(s) for s in BRONZE.values()}
    tables.update({
        "control.run_log": C.RUN_LOG, "control.error_log": C.ERROR_LOG,
        "control.checkpoints": C.CHECKPOINTS, "control.lineage": C.LINEAGE,
    })
    return tables


def create_layers(spark: SparkSession, root: str) -> DataFrame:
    """Create the namespaces and registry tables if missing; list what exists."""
    root = root.rstrip("/")
    for layer in LAYERS:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer} LOCATION '{root}/{layer}'")
    rows = []
    for name, schema in registry_tables().items():
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        layer, table = name.split(".")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
            f"LOCATION '{root}/{layer}/{table}'"
        )
        rows.append((layer, table, len(schema.fields)))
    return spark.createDataFrame(rows, "namespace string, table_name string, n_columns int")


def point_to_current(spark: SparkSession, store: TableStore) -> None:
    """Point each catalog table of the store's warehouse at its current committed version.

    Commits already do this for the tables they switch; this catches up
    tables created after their last commit.
    """
    store.point_catalog({"table_name": name, **v} for name, v in store.versions().items())
