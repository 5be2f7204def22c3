"""The corpus operators on small tables with nulls, ties, repeated rows and clashing column names. All texts are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, components, embedding_dedup, kd_shards, mixing, nearest, pages, passages, simhash, url_rules

DOCS = "doc_id bigint, text string, source string, count bigint"
LONG = " ".join(f"w{i * i % 97}" for i in range(70))
ROWS = [(1, LONG, "a", 1), (2, f"New start. {LONG} New end.", "b", None), (3, None, None, 3), (4, "", "a", 4),
        (5, "only five words stand here", "b", 5), (6, LONG, "b", 6), (7, "x " * 5000, "a", 7)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


def test_near_duplicates(spark, docs):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r["component_id"] for i, r in got.items() if i in (1, 3, 4, 5, 6)} == {1: 1, 3: 3, 4: 3, 5: 5, 6: 1}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(10, 40)] + [(7, 7), (5, 10), (None, 3)]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(10, 40)]}


def test_repeated_passages_leave_and_offsets_stay(docs):
    got = {r["doc_id"]: r for r in passages.remove_repeats(docs).collect()}
    assert got[1]["text"] == LONG and got[1]["removed"] == [] and got[3]["text"] is None
    assert got[6]["text"] == "" and [tuple(s) for s in got[6]["removed"]] == [(0, len(LONG))]
    assert got[2]["text"].startswith("New start.") and got[2]["text"].endswith("New end.") and len(got[2]["text"].split()) < 40
    assert got[2]["count"] is None and got[5]["text"] == ROWS[4][1]


def test_passages_inside_lines_leave_whole(spark):
    rng = np.random.default_rng(4)
    words = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 10 ** 6, n))
    copied = [words(51) for _ in range(300)]
    rows = [(i, f"{words(20)} {p} {words(20)}") for i, p in enumerate(copied)]
    around = [(words(20), words(20)) for _ in copied]
    rows += [(1000 + i, f"{a} {p} {b}") for i, (p, (a, b)) in enumerate(zip(copied, around))]
    got = {r["doc_id"]: r["text"] for r in passages.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == dict(rows[:300]) | {1000 + i: f"{a} {b}" for i, (a, b) in enumerate(around)}


def test_mix_reaches_targets(docs):
    pieces, sizes = mixing.mix(docs, slots=64)
    taken = {r["doc_id"]: r["n"] for r in pieces.groupBy("doc_id").agg(F.sum(F.col("word_to") - F.col("word_from")).alias("n")).collect()}
    rows = {r["doc_id"]: r for r in sizes.collect()}
    assert len(rows) == len(ROWS) and all(taken.get(i, 0) <= 2 * r["size"] for i, r in rows.items())
    for group in ((1, 4, 7), (2, 5, 6), (3,)):
        assert abs(sum(taken.get(i, 0) for i in group) - rows[group[0]]["target"]) <= 1
    mixed = mixing.mixed_documents(docs, slots=64)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count("text"))).first()[0] == sum(taken.values())


def test_mix_alternates_between_sources(spark):
    rows = [(i, "ten words " * 5, "a" if i < 200 else "b") for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    sources = [r["source"] for r in mixing.mixed_documents(frame, weights=(1, 1), share=1.0, slots=400).collect()]
    assert len(sources) == 400 and all(8 <= sources[i:i + 20].count("a") <= 12 for i in range(0, 400, 20))


def test_shards_have_near_equal_bytes(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, "en").alias("lang"), (F.col("id") % 50 + 1).alias("bytes"))
    got = kd_shards.kd_shards(kd_shards.with_rank(rows, "lang", "rank"), {"lang": F.col("rank")}, F.col("bytes"), 7, "id").toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert sorted(sizes.index) == list(range(7)) and sizes.max() - sizes.min() <= 200
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])


def test_sources_that_begin_alike_get_a_shard_each(spark):
    rows = spark.range(4000).select("id", F.concat(F.lit("https://site"), (F.col("id") % 4).cast("string")).alias("source"), F.lit(10).alias("bytes"))
    ranked = kd_shards.with_rank(rows.unionByName(rows.filter("id < 3").withColumns({"source": F.lit(None), "bytes": F.lit(0)})), "source", "rank")
    assert {(r["source"], r["rank"]) for r in ranked.select("source", "rank").distinct().collect()} == {
        (None, None), *((f"https://site{i}", i + 1) for i in range(4))}
    got = kd_shards.kd_shards(ranked, {"source": F.col("rank")}, F.col("bytes"), 4, "id").filter("source IS NOT NULL")
    assert sorted(tuple(r) for r in got.select("source", "shard").distinct().collect()) == [(f"https://site{i}", i) for i in range(4)]
    assert kd_shards.with_rank(rows.limit(0), "source", "rank").count() == 0


def test_unmarked_menus_and_notices_leave_as_site_template(spark):
    menus = ["<div><a>Home</a><a>Shop</a></div>", "<div><a>Start</a><a>Find</a></div>", "<div><a>All</a></div>"]
    html = lambda i: f"{menus[i % 3]}<section><h1>Page {i}</h1><p>Text {i}.</p></section><div>We use cookies.</div><p>Imprint</p>"
    rows = [(i, f"http://a.org/{i}", html(i)) for i in range(60)]
    got = {r["page_id"]: r["text"] for r in pages.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"Page {i} Text {i}." for i in range(60)}


def test_vectors_against_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    matrix = np.concatenate([base, base[:15] + 0.1 * rng.standard_normal((15, 16)), base[:3]])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(matrix)] + [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    units = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(frame).collect()}
    assert len(got) == len(rows) and all(got[i]["n_links"] == near[i].sum() - 1 for i in range(len(matrix)))
    assert all(got[i]["component_id"] == i and got[i]["n_links"] == 0 for i in (100, 101, 102))
    found = nearest.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=5, reach=3).toPandas()
    for q, answer in found.groupby("query_id"):
        far = np.sqrt(((matrix - matrix[q]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(len(far)), far)) if i != q][:5]
        assert answer.sort_values("rank")["vec_id"].tolist() == want


def test_pages_tokens_and_urls_keep_every_row(spark, docs):
    web = spark.createDataFrame([(i, f"http://a.org/{i}", f"<div>Same on all</div><p>page {i}</p>") for i in range(12)] + [(90, None, None)],
                                "page_id bigint, url string, html string")
    assert {r["page_id"]: r["text"] for r in pages.extract_text(web).collect()} == {i: f"page {i}" for i in range(12)} | {90: ""}
    judged = url_rules.filter_urls(web, [("org", "/1", "block")]).collect()
    assert sorted(r["page_id"] for r in judged if r["verdict"] == "block") == [1, 10, 11]
    from ledgerflow.llm.queries import default_vocabulary
    back = bpe.decode_ids(bpe.encode_texts(docs, default_vocabulary()), default_vocabulary()).collect()
    assert all(r["decoded"] == (r["text"] or "") for r in back) and len(back) == len(ROWS)


def test_copies_of_an_article_are_no_template(spark):
    copy = "<div>Same on all</div><article><h1>Title</h1><p>First part.</p><p>Second part.</p></article>"
    rows = [(i, f"http://a.org/{i}", copy) for i in range(30)] + [(i, None, copy) for i in range(30, 50)]
    rows += [(i, f"http://a.org/{i}", f"<article><div>Same on all</div><p>page {i}</p></article>") for i in range(50, 62)]
    got = {r["page_id"]: r["text"] for r in pages.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: "Title First part. Second part." if i < 50 else f"page {i}" for i in range(62)}


def test_rows_without_an_id_stay(spark):
    from corpus_pipeline import keep_one_of_each

    rows = [(None, "one text of five words", "a"), (None, "one text of five words", "a"), (1, "one text of five words", "a"),
            (2, "one text of five words", "a"), (3, "quite another text stands here", "b")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert sorted(r["doc_id"] or 0 for r in keep_one_of_each(spark, frame, "").collect()) == [0, 0, 1, 3]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows[1:], frame.schema), slots=8)
    assert None in {r["doc_id"] for r in mixed.collect()}
