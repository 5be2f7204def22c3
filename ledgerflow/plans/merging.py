"""Merging runs into stored tables, at the cost of what the runs touch.

A stored table is cut into parts by its key: documents by ranges of their number, so new
and lately changed ones share few parts, and master data by a hash. Only parts that the
delivered rows fall into are read and written again; all others keep their files. The
merge itself doesn't depend on the order in which runs arrive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import q
from ledgerflow.operators.upsert import REFUSED, SEQ, merge_arrivals, one_row_per_run, raise_where, run_effects, with_arrivals
from ledgerflow.sinks.store import PART, TableStore

DOCUMENTS_PER_PART, MASTER_PARTS = 1_000_000, 32
SLICE, SLICES_PER_PART = "_slice", 32


@dataclass(frozen=True)
class MergeRule:
    """How a table is kept current: its key, its policy (see ``operators.upsert``) and what cuts it into parts."""

    keys: tuple[str, ...]
    policy: str
    version: str | None
    documents_per_part: int = DOCUMENTS_PER_PART

    @property
    def part(self) -> str:
        """SQL for the part of a row, by its key alone."""
        if "doc_entry" in self.keys:
            return f"doc_entry DIV {self.documents_per_part}"
        return f"pmod(xxhash64({', '.join(map(q, self.keys))}), {MASTER_PARTS})"

    @property
    def together(self) -> tuple[str, ...]:
        """The columns whose rows one task merges and writes: a slice of a part, of one document kind."""
        return (PART, SLICE, *(k for k in self.keys if k == "doc_kind"))

    def placed(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their part, and their slice of it: neighbouring documents, small enough for one task."""
        documents = max(1, self.documents_per_part // SLICES_PER_PART)
        piece = f"doc_entry DIV {documents}" if "doc_entry" in self.keys else "0"
        return rows.selectExpr("*", f"CAST({self.part} AS STRING) AS {PART}", f"CAST({piece} AS BIGINT) AS {SLICE}")


def merge_runs(store: TableStore, name: str, rows: DataFrame, rule: MergeRule, columns: Sequence[str],
               current: dict | None) -> tuple[dict | None, int | None]:
    """Merge delivered ``rows`` of some runs into table ``name``, writing the touched parts anew.

    ``current`` is the table's version so far (see ``TableStore.versions``). Returns the manifest
    entry that makes the new parts current, and the first run that a merge must refuse. If there
    is one, or no rows were delivered, there is no entry.

    Rows are shuffled once, by slices of parts: copies within a run collapse, runs merge and
    parts are written in the same pass that checks them. Only keys and versions are read
    again, to count what each run did.
    """
    keys = (PART, SLICE, *rule.keys)
    delivered = rows.select(*columns)
    touched = delivered.agg(F.collect_set(F.expr(rule.part).cast("string"))).first()[0] if current else []
    per_run = one_row_per_run(rule.placed(delivered), keys, together=rule.together)
    checked = raise_where(per_run, "_refused", f"concat('{REFUSED}', CAST({SEQ} AS STRING))")
    incoming = with_arrivals(checked.drop("_refused"), keys, rule.policy)
    schema = incoming.drop(PART, SLICE).schema
    stored = store.read_version(current, schema, touched) if any(part in current["parts"] for part in touched) else None
    arrived = incoming if stored is None else rule.placed(stored).repartition(*rule.together).unionByName(incoming)
    try:
        entry = store.write_parts(name, merge_arrivals(arrived, keys, rule.policy, rule.version).drop(SLICE), rule.version, current)
    except Exception:
        refused = per_run.filter("_refused").agg(F.min(SEQ)).first()[0]
        if refused is None:
            raise
        return None, refused
    seen = delivered.select(*rule.keys, SEQ, *([rule.version] if rule.version else [])).repartition(*rule.keys).distinct()
    effects = run_effects(stored, with_arrivals(seen, rule.keys, rule.policy), rule.keys, rule.policy, rule.version).collect()
    if not effects:
        return None, None
    return entry | {"run_counts": {r[SEQ]: (r["inserted"], r["changed"], r["ignored"]) for r in effects},
                    "max_batch_id": max(r[SEQ] for r in effects)}, None
