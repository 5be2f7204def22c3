"""The profit-centre spreadsheet, ingested from its export.

The mapping of profit centres to warehouses is maintained by hand in a
spreadsheet. Its export (CSV, or the same columns in Parquet) is read with a
fixed schema and its cells are cleaned: surrounding white space is removed,
empty cells become null and wholly blank rows are dropped. Case is kept and
repeated rows stay, since the dimension built on it decides between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import FEED_SCHEMAS

COLUMNS = ("center_code", "center_name", "warehouse")


def _clean(c: str):
    t = F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
    return F.when(t == "", F.lit(None)).otherwise(t).alias(c)


def clean_profit_centers(sheet: DataFrame) -> DataFrame:
    """Trimmed cells, empty as null, rows with no value at all dropped."""
    df = sheet.select(*[_clean(c) for c in COLUMNS])
    return df.filter(F.coalesce(*[F.col(c) for c in COLUMNS]).isNotNull())


def read_profit_center_sheet(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read the spreadsheet export at ``path`` (CSV with a header row, or Parquet) and clean it."""
    schema = FEED_SCHEMAS["profit_centers"]
    if fmt == "csv":
        raw = spark.read.schema(schema).option("header", True).csv(path)
    else:
        raw = spark.read.schema(schema).format(fmt).load(path)
    return clean_profit_centers(raw)


# Cross-check SQL (DuckDB) of the cleaned sheet.
PROFIT_CENTER_SHEET_SQL = (
    "SELECT * FROM (SELECT "
    + ", ".join(
        f"nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '') AS {c}" for c in COLUMNS)
    + " FROM profit_centers) s WHERE coalesce(center_code, center_name, warehouse) IS NOT NULL"
)
