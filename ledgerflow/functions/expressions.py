"""Column expressions shared by the transforms.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import rules as R


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket(group_name: str | Column, keep: Iterable[str] = R.BUCKET_GROUPS,
           other: str = R.OTHER_BUCKET) -> Column:
    """Item bucket: the group name when it is exactly one of ``keep``, else ``other`` (nulls too)."""
    g = col(group_name)
    return F.when(g.isin(list(keep)), g).otherwise(F.lit(other))


def segment(item_bucket: str | Column) -> Column:
    """Inventory segment of an item bucket: ``IA`` or ``OMNI/Others``."""
    b = col(item_bucket)
    return F.when(b == R.IA_SEGMENT, F.lit(R.IA_SEGMENT)).otherwise(F.lit(R.OTHER_SEGMENT))


def round_half_up(x: str | Column, scale: int) -> Column:
    """Round half away from zero (``F.round`` on decimals; ``F.bround`` would round to even)."""
    return F.round(col(x), scale)


def percent(part: str | Column, whole: str | Column, scale: int = 6,
            zero: Column | None = None) -> Column:
    """``part / whole * 100`` rounded half away from zero.

    A zero ``whole`` gives ``zero`` (null by default); a null input gives null.
    """
    p, w = col(part), col(whole)
    value = round_half_up(p * 100 / w, scale)
    return F.when(w == 0, zero if zero is not None else F.lit(None)).otherwise(value)


def ratio(part: str | Column, whole: str | Column, scale: int = 6) -> Column:
    """``part / whole`` rounded half away from zero; null for a zero or null ``whole``."""
    p, w = col(part), col(whole)
    return F.when(w == 0, F.lit(None)).otherwise(round_half_up(p / w, scale))


def month_start(d: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(col(d), "month")


def q(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def cast_all(df: DataFrame, spec: Iterable[tuple[str, str]]) -> DataFrame:
    """Select exactly the listed columns, each cast to its declared type.

    One SQL projection, parsed on the JVM side in a single call.
    """
    return df.selectExpr(*[f"CAST({q(c)} AS {t}) AS {q(c)}" for c, t in spec])


def parse_columns(text: str) -> list[tuple[str, str]]:
    """``"a string, b decimal(18,2)"`` -> ``[("a", "string"), ("b", "decimal(18,2)")]``."""
    out, depth, cur = [], 0, ""
    for ch in text:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur.strip())
            cur = ""
        else:
            cur += ch
    if cur.strip():
        out.append(cur.strip())
    return [tuple(p.split(" ", 1)) for p in out]
