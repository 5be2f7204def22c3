"""Nightly load, resume, refusal and the streams, on a tiny made-up extract."""

import datetime as dt
import threading
from decimal import Decimal as D
from pathlib import Path
from urllib.parse import urlparse

import pytest

from builders import T0, header, line, write_extract
from conftest import bag
from ledgerflow.operators.current import current_documents, current_lines
from ledgerflow.operators.staging import stage
from ledgerflow.plans import extracts, jobs, loads, merging
from ledgerflow.schemas import BRONZE, FEED_SCHEMAS
from ledgerflow.sinks.checkpoints import ensure_checkpoint_dir
from ledgerflow.sinks.control import Control
from ledgerflow.sinks.store import TableStore, _described
from ledgerflow.sources.feeds import Feeds
from ledgerflow.streaming import upserts

V = dt.datetime(2024, 1, 1, 8)


def _history():
    hs = [header("invoice", 1, 1), header("invoice", 1, 2, update_date=V - dt.timedelta(1)),
          header("invoice", 1, 3, update_date=V + dt.timedelta(1), doc_total=D("7.00")),
          header("ap_credit", 2, 1, update_date=None), header("ap_credit", 2, 3),
          header("receipt", 3, 2), header("transfer", 4, 3, from_warehouse="W1")]
    ls = [line("invoice", 1, 0, 1), line("invoice", 1, 0, 2, quantity=D("9")),
          line("invoice", 1, 1, 3), line("transfer", 4, 0, 3, from_warehouse="W2")]
    return hs, ls


def _bronze(spark, store):
    return {n: bag(store.read(f"bronze.{n}").collect()) for n in ("invoices", "invoice_lines",
                                                                  "ap_credits", "receipts")}


def test_load_equals_merges_and_resumes(spark, scratch):
    folder = write_extract(spark, f"{scratch}/src", *_history())
    full = f"{scratch}/full"
    summary = {r["table_name"]: r for r in
               loads.nightly_bronze_load(spark, folder, full).collect()}
    assert len(summary) == 24
    store = TableStore(spark, full)
    for name in ("invoices", "invoice_lines", "ap_credits", "receipts"):
        want = bag(jobs.bronze_table(spark, folder, name).collect())
        assert bag(store.read(f"bronze.{name}").collect()) == want
    inv = store.read("bronze.invoices").first()
    assert inv["batch_id"] == 3 and inv["doc_total"] == D("7.00")
    assert summary["invoices"]["data_mark"] == V + dt.timedelta(1)
    assert summary["ap_credits"]["row_count"] == 1
    assert store.read("bronze.ap_credits").first()["batch_id"] == 1
    log = Control(store).run_log().filter("name = 'merge_invoices'").collect()
    assert sorted((r["batch_id"], r["row_count"]) for r in log) == [(1, 1), (2, 0), (3, 1)]
    # stop after run 1 and after one table, then restart: same end state
    part, some = f"{scratch}/part", ["invoices", "invoice_lines", "ap_credits", "receipts"]
    loads.nightly_bronze_load(spark, folder, part, until_batch=1, tables=some,
                              stop_after=lambda t: t == "invoice_lines")
    loads.nightly_bronze_load(spark, folder, part, tables=some)
    assert _bronze(spark, TableStore(spark, part)) == _bronze(spark, store)
    # replaying a finished load changes nothing
    loads.nightly_bronze_load(spark, folder, part, tables=some)
    assert _bronze(spark, TableStore(spark, part)) == _bronze(spark, store)


def test_tables_are_built_side_by_side_and_committed_in_order(spark, scratch, monkeypatch):
    both, build = threading.Barrier(2), loads.build_version

    def when_two_are_built(*args):
        both.wait(60)
        return build(*args)

    monkeypatch.setattr(loads, "build_version", when_two_are_built)
    folder, root = write_extract(spark, f"{scratch}/src", *_history()), f"{scratch}/w"
    loads.nightly_bronze_load(spark, folder, root, tables=["invoices", "invoice_lines"])
    committed = TableStore(spark, root).versions()
    assert committed["bronze.invoices"]["committed_at"] < committed["bronze.invoice_lines"]["committed_at"]
    assert committed["bronze.invoice_lines"]["row_count"] == 2


def test_refused_run_stops_and_changes_nothing(spark, scratch):
    hs, ls = _history()
    ls.append(line("invoice", 1, 1, 3, quantity=D("1")))  # made-up conflicting copy
    folder = write_extract(spark, f"{scratch}/bad", hs, ls)
    root = f"{scratch}/w"
    with pytest.raises(loads.MergeRefused):
        loads.nightly_bronze_load(spark, folder, root)
    store = TableStore(spark, root)
    lines_ = store.read("bronze.invoice_lines").collect()
    assert max(r["batch_id"] for r in lines_) == 2  # run 3 refused, runs 1-2 kept
    assert not store.exists("bronze.credit_notes")  # the load stopped
    assert Control(store).error_log().filter("target_table = 'bronze.invoice_lines'").count() == 1


def test_replayed_load_logs_each_reject_once(spark, scratch):
    hs, ls = _history()
    # made-up item codes longer than the source allows; the second is a repeated row
    long_code, some = "X" * 60, ["invoices", "invoice_lines"]
    ls += [line("invoice", 1, 5, 2, item_code=long_code)] * 2
    folder = write_extract(spark, f"{scratch}/rej", hs, ls)
    root = f"{scratch}/w"
    loads.nightly_bronze_load(spark, folder, root, tables=some)
    log = Control(TableStore(spark, root)).error_log()
    first = bag(log.select("target_table", "failed_record").collect())
    assert sum(first.values()) == 2
    staged = {r["name"]: (r["row_count"], r["rejected"]) for r in Control(TableStore(spark, root)).run_log().collect()}
    assert staged["stage_doc_lines"] == (6, 2) and staged["stage_doc_headers"] == (7, 0)
    loads.nightly_bronze_load(spark, folder, root, tables=some)
    again = Control(TableStore(spark, root)).error_log()
    assert bag(again.select("target_table", "failed_record").collect()) == first


def test_catalog_tables_follow_commits(spark, scratch):
    from ledgerflow.plans.layers import create_layers

    folder = write_extract(spark, f"{scratch}/src", *_history())
    root = f"{scratch}/cat"
    create_layers(spark, root)
    assert spark.table("bronze.invoices").count() == 0
    some = ["invoices", "invoice_lines", "ap_credits", "agents"]
    loads.nightly_bronze_load(spark, folder, root, until_batch=1, tables=some)
    loads.nightly_bronze_load(spark, folder, root, tables=some)
    create_layers(spark, root)  # leaves what is there
    store = TableStore(spark, root)
    for name in some:
        assert bag(spark.table(f"bronze.{name}").collect()) == \
            bag(store.read(f"bronze.{name}").collect())
    # a second warehouse in the same session leaves these tables where they are
    before = [_described(spark, "bronze.invoices", "View Text"), _described(spark, "bronze.agents", "Location")]
    loads.nightly_bronze_load(spark, folder, f"{scratch}/other", tables=some)
    assert before == [_described(spark, "bronze.invoices", "View Text"), _described(spark, "bronze.agents", "Location")]
    assert all("/cat/" in place for place in before)


def test_streams_equal_batch_merges(spark, scratch):
    hs, ls = _history()
    src = f"{scratch}/landing"
    # land each run as its own file, as nightly extraction runs arrive
    for b in (1, 2, 3):
        write_extract(spark, f"{src}/run{b}", [h for h in hs if h["batch_id"] == b],
                      [x for x in ls if x["batch_id"] == b])
    feeds = {f: f"{src}/run*/{f}.parquet" for f in ("doc_headers", "doc_lines")}
    got = upserts.stream_document_upserts(spark, feeds["doc_headers"], f"{scratch}/s1",
                                          files_per_trigger=1)
    folder = write_extract(spark, f"{scratch}/all", hs, ls)
    want = current_documents(stage(Feeds(spark, folder).doc_headers, "doc_headers"))
    assert bag(got.collect()) == bag(want.select(*got.columns).collect())
    got_lines = upserts.stream_line_upserts(spark, feeds["doc_lines"], f"{scratch}/s2",
                                            files_per_trigger=2)
    want_lines = current_lines(stage(Feeds(spark, folder).doc_lines, "doc_lines"))
    assert bag(got_lines.collect()) == bag(want_lines.select(*got_lines.columns).collect())
    assert T0


def test_load_that_died_after_a_commit_is_completed(spark, scratch, monkeypatch):
    folder = write_extract(spark, f"{scratch}/src", *_history())
    root = f"{scratch}/w"
    record = loads.record_commits

    def die(control, versions):
        if versions:
            raise OSError("made-up loss of the session")

    monkeypatch.setattr(loads, "record_commits", die)
    with pytest.raises(OSError):
        loads.nightly_bronze_load(spark, folder, root, tables=["invoices"])
    assert Control(TableStore(spark, root)).checkpoints().count() == 0
    monkeypatch.setattr(loads, "record_commits", record)
    summary = {r["table_name"]: r for r in loads.nightly_bronze_load(spark, folder, root, tables=["invoices"]).collect()}
    assert summary["invoices"]["data_mark"] == V + dt.timedelta(1)
    log = Control(TableStore(spark, root)).run_log().filter(
        "name = 'merge_invoices' AND status = 'success'").collect()
    assert sorted((r["batch_id"], r["row_count"]) for r in log) == [(1, 1), (2, 0), (3, 1)]


def test_merges_and_streams_raise_on_a_refused_run(spark, scratch):
    hs, ls = _history()
    ls.append(line("invoice", 1, 1, 3, quantity=D("1")))  # made-up conflicting copy
    folder = write_extract(spark, f"{scratch}/bad", hs, ls)
    with pytest.raises(Exception, match="two different rows for one key, in run .*3"):
        jobs.bronze_table(spark, folder, "invoice_lines").collect()
    root = f"{scratch}/s"
    with pytest.raises(Exception, match="two different rows"):
        upserts.stream_line_upserts(spark, jobs.feed_pattern(folder, "doc_lines"), root)
    assert Control(TableStore(spark, root)).error_log().count() == 1


def test_changed_documents_land_with_their_lines(spark, scratch):
    hs, ls = _history()
    folder, root = write_extract(spark, f"{scratch}/src", hs, ls), f"{scratch}/w"
    assert extracts.extract_changed_documents(spark, folder, root).count() == len(hs)
    store = TableStore(spark, root)
    assert store.read("landing.document_lines").count() == len(ls)
    # the saved mark is the greatest version taken; rows without a version are always taken
    again = extracts.extract_changed_documents(spark, folder, root).collect()
    assert sorted((r["doc_kind"], r["batch_id"]) for r in again) == [("ap_credit", 1), ("invoice", 3)]
    assert [(r["line_num"], r["batch_id"]) for r in store.read("landing.document_lines").collect()] == [(1, 3)]


def test_appended_rows_are_taken_once(spark, scratch):
    hs, ls = _history()
    folder, root = write_extract(spark, f"{scratch}/src", hs, ls + ls[:1]), f"{scratch}/w"
    first, second, third = ({r["source_table"]: tuple(r)[1:] for r in extracts.extract_appended_rows(spark, folder, root, until).collect()}
                            for until in (1, None, None))
    assert first["doc_lines"] == (None, 2, 1) and second["doc_lines"] == (1, 3, 3) and third["doc_lines"] == (3, 0, 3)
    assert first["partners"] == (None, 1, 1) and second["partners"] == (1, 0, 1)
    assert TableStore(spark, root).read("landing.doc_lines").count() == 3


def test_goods_return_lines_keep_the_latest_run(spark, scratch):
    ls = [line("goods_return", 1, 0, 1), line("goods_return", 1, 0, 2, item_code=None), line("goods_return", 1, 1, 1),
          line("receipt", 1, 0, 3)]
    got = jobs.goods_return_lines(spark, write_extract(spark, f"{scratch}/src", [], ls)).collect()
    assert sorted((r["line_num"], r["batch_id"], r["item_code"] is None) for r in got) == [(0, 2, True), (1, 1, False)]


def _late_history():
    """Made-up runs, among them an old first state without a version and a state that only a late run has."""
    hs = [header("invoice", 1, b, update_date=V + dt.timedelta(b % 3), doc_total=D(b)) for b in (1, 2, 3, 4)]
    hs += [header("receipt", 5, b, update_date=None if b == 1 else V + dt.timedelta(b), doc_total=D(b)) for b in (1, 2, 3)]
    hs += [header("receipt", 6, 2), header("invoice", 2, 2), header("invoice", 250, 3)]
    ls = [line("invoice", 1, 0, b, quantity=D(b)) for b in (1, 2, 4)] + [line("invoice", 2, 0, 2)]
    return hs, ls


def test_runs_that_land_late_are_merged_and_logged(spark, scratch):
    folder, root = write_extract(spark, f"{scratch}/src", *_late_history()), f"{scratch}/w"
    some = ["invoices", "invoice_lines", "receipts"]
    loads.nightly_bronze_load(spark, folder, root, tables=some, landed="batch_id IN (3, 4)")
    loads.nightly_bronze_load(spark, folder, root, tables=some, landed="batch_id <> 1")
    loads.nightly_bronze_load(spark, folder, root, tables=some)
    store = TableStore(spark, root)
    for name in some:
        assert bag(store.read(f"bronze.{name}").collect()) == bag(jobs.bronze_table(spark, folder, name).collect()), name
    # run 1 came last and brought the receipt's first state, whose missing version blocks all others
    assert {r["doc_entry"]: r["batch_id"] for r in store.read("bronze.receipts").collect()} == {5: 1, 6: 2}
    log = {(r["table_name"], r["batch_id"]): r["row_count"] for r in Control(store).run_log().filter("name LIKE 'merge%'").collect()}
    assert log == {("invoices", 3): 2, ("invoices", 4): 1, ("invoices", 2): 2, ("invoices", 1): 0, ("invoice_lines", 4): 1,
                   ("invoice_lines", 2): 1, ("invoice_lines", 1): 0, ("receipts", 3): 1, ("receipts", 2): 1, ("receipts", 1): 1}


def test_a_run_rewrites_only_the_parts_it_touches(spark, scratch):
    hs, ls = _late_history()
    folder, root = write_extract(spark, f"{scratch}/src", hs, ls), f"{scratch}/w"
    store = TableStore(spark, root)
    for until in (3, 4):  # run 4 only brings invoice 1
        loads.nightly_bronze_load(spark, folder, root, tables=["invoices"], until_batch=until, documents_per_part=100)
        if until == 3:
            before = store.versions()["bronze.invoices"]["parts"]
    after = store.versions()["bronze.invoices"]["parts"]
    assert set(after) == {"0", "2"} and after["2"] == before["2"] and after["0"]["path"] != before["0"]["path"]
    assert bag(store.read("bronze.invoices").collect()) == bag(jobs.bronze_table(spark, folder, "invoices").collect())


def test_merged_rows_are_shuffled_once_before_they_are_written(spark, scratch, capsys, monkeypatch):
    plans, write = [], TableStore.write_version
    monkeypatch.setattr(TableStore, "write_version", lambda store, name, df, by=(): plans.append(df) or write(store, name, df, by))
    rows = spark.createDataFrame([line("invoice", e, 0, b) for e in (1, 99, 250) for b in (1, 2)], FEED_SCHEMAS["doc_lines"])
    rule, columns = merging.MergeRule(("doc_entry", "line_num"), "overwrite", None, 100), BRONZE["invoice_lines"].columns
    entry, refused = merging.merge_runs(TableStore(spark, scratch), "bronze.invoice_lines", rows, rule, columns, None)
    assert refused is None and {p: v[1] for p, v in entry["parts"].items()} == {"0": 2, "2": 1}
    plans[0].explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_a_lookup_with_an_ambiguous_code_is_refused(spark, scratch):
    codes = [dict(list_name="agents", code="A1", name="One"), dict(list_name="agents", code="A1 ", name="Two")]  # equal once trimmed
    folder, root = write_extract(spark, f"{scratch}/src", code_lists=codes), f"{scratch}/w"
    for read in (lambda df: df.collect(), lambda df: df.count(), lambda df: df.select("code").collect()):
        with pytest.raises(Exception, match="two different rows for one key"):
            read(jobs.merge_agents(spark, folder))
    with pytest.raises(Exception, match="two different rows for one key"):
        loads.nightly_bronze_load(spark, folder, root, tables=["agents"])
    control = Control(TableStore(spark, root))
    assert [(r["status"], r["row_count"]) for r in control.run_log().filter("name = 'merge_agents'").collect()] == [("failed", 0)]
    assert control.error_log().count() == 1 and not control.store.exists("bronze.agents")


def test_counting_refuses_a_bad_run(spark, scratch):
    ls = [line("invoice", 1, 0), line("invoice", 1, 0, quantity=D("1"))]  # made-up conflicting copies
    table = jobs.bronze_table(spark, write_extract(spark, f"{scratch}/src", (), ls), "invoice_lines")
    for read in (lambda: table.count(), lambda: table.select("doc_entry").collect()):
        with pytest.raises(Exception, match="two different rows for one key, in run .*1"):
            read()


def test_a_storage_error_is_no_empty_warehouse(spark, scratch):
    store = TableStore(spark, f"{scratch}/w")
    assert store.versions() == {}
    # made-up damage: the manifest's folder can't be read as one
    (Path(scratch) / "w" / "control").mkdir(parents=True)
    (Path(scratch) / "w" / "control" / "table_versions").write_bytes(b"no Parquet file")
    with pytest.raises(Exception):
        store.versions()
    with pytest.raises(Exception):
        TableStore(spark, "nowhere://bucket/w").versions()


def test_streams_take_runs_in_any_order(spark, scratch):
    hs, ls = _late_history()
    folder = write_extract(spark, f"{scratch}/all", hs, ls)
    want = current_documents(stage(Feeds(spark, folder).doc_headers, "doc_headers"))
    for order in ((3, 1, 4, 2), (4, 3, 2, 1)):
        source, root = f"{scratch}/landing{order[0]}", f"{scratch}/s{order[0]}"
        for b in order:
            spark.createDataFrame([tuple(h.get(f) for f in FEED_SCHEMAS["doc_headers"].fieldNames()) for h in hs if h["batch_id"] == b],
                                  FEED_SCHEMAS["doc_headers"]).coalesce(1).write.parquet(f"{source}/run{b}")
            got = upserts.stream_document_upserts(spark, f"{source}/run*", root)
        assert bag(got.collect()) == bag(want.select(*got.columns).collect())


def test_merged_rows_are_stored_in_their_table_only(spark, scratch):
    feeds = Feeds(spark, write_extract(spark, f"{scratch}/src", *_history()))
    rows = stage(feeds.doc_lines, "doc_lines").filter("doc_kind = 'invoice'")
    kept = Path(urlparse(ensure_checkpoint_dir(spark)).path)
    before = set(kept.iterdir())
    entry, refused = loads.build_version(TableStore(spark, f"{scratch}/w"), BRONZE["invoice_lines"], rows, {1, 2, 3}, None, V)
    assert refused is None and entry["row_count"] == 2 and entry["run_counts"] == {1: (1, 0, 0), 2: (0, 1, 0), 3: (1, 0, 0)}
    assert set(kept.iterdir()) == before
