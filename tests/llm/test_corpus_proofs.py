"""Language, token alignment and manifest against plain restatements of their rules. All texts are made up."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import alignment, language, manifest

FOLDER = Path(os.environ["TOKENIZER_DIR"])
A, B = FOLDER / "byte_bpe_50k.json", FOLDER / "piece_bpe_32k.model"
DOCS = "doc_id bigint, text string, source string, score string, block string"
TEXTS = ["Overlaps expand within groups.", None, "", " ", "  two  gaps ", "a\n b\t ", "▁ is a letter here", "日本語 テスト 🎉👩‍👩‍👧", "ab" * 300,
         "<|endoftext|> <s> is plain text", "Overlaps expand within groups.", "é" * 90 + " end", "don't we'll\x1c x"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "ab"[i % 2] if i else None, "s", None) for i, t in enumerate(TEXTS)], DOCS)


def by_hand(aligner, text):
    """Groups between the offsets at which tokens of both vocabularies end."""
    a, b = aligner.read(text) if text else ([], [])
    if not text or not aligner.spells(text, a, b):
        return []
    ends = [np.cumsum([len(names[i]) for i in ids]).tolist() for ids, names in ((a, aligner.a_bytes), (b, aligner.b_bytes))]
    shared = [0, *sorted(set(ends[0]) & set(ends[1]))]
    return [([t for t, e in zip(a, ends[0]) if lo < e <= hi], [t for t, e in zip(b, ends[1]) if lo < e <= hi])
            for lo, hi in zip(shared, shared[1:])]


def test_alignment_against_brute_force(docs):
    aligner = alignment.Aligner(A.read_bytes(), B.read_bytes())
    groups = [by_hand(aligner, t) for t in TEXTS]
    links = [Counter((a, b) for ga, gb in g for a in ga for b in gb) for g in groups]
    count = Counter(pair for found in links for pair in found)
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    got = {r["doc_id"]: r for r in alignment.score_links(alignment.align_texts(docs, A, B)).collect()}
    assert len(got) == len(TEXTS) and groups[6] == [] and groups[7]
    for i, g in enumerate(groups):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        want = (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), links[i].total(), written,
                sum(n for (a, b), n in links[i].items() if count[a, b] == best[a]), sum(n * count[p] for p, n in links[i].items()))
        assert tuple(got[i][c] for c in ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")) == want, TEXTS[i]


def test_long_groups_keep_all_links():
    aligner = alignment.Aligner(A.read_bytes(), B.read_bytes())
    a, b = np.array([5, 5, 6] * 50), np.array([7, 8] * 40)
    zeros = np.zeros(200, np.int64)
    _, x, y, times = aligner.links(a, b, zeros[:150], zeros[:80], 1)
    assert dict(zip(zip(x.tolist(), y.tolist()), times.tolist())) == {(5, 7): 4000, (5, 8): 4000, (6, 7): 2000, (6, 8): 2000}


def tree_by_hand(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def test_versions_share_all_but_the_path():
    leaves = [sha(str(i)) for i in range(300)]
    tree = manifest.Tree.over(leaves)
    assert [list(level) for level in tree.levels] == tree_by_hand(leaves)
    version = tree.replace(170, sha("new"))
    want = tree_by_hand(leaves[:170] + [sha("new")] + leaves[171:])
    assert [[version.node(k, i) for i in range(len(level))] for k, level in enumerate(want)] == want
    assert version.top == want[-1][0] != tree.top and len(version.own) == 4


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_against_brute_force(spark, levels):
    # one large source, a null one, a single row, and copies without an id
    rows = [(i, "hot") for i in range(600)] + [(i, None) for i in range(1000, 1020)] + [(7000, "é")] + [(None, "x")] * 3
    frame = spark.createDataFrame([(i, s, f"text {i}") for i, s in rows], "doc_id bigint, source string, text string")
    found = F.when(F.col("doc_id") % 7 == 0, F.sha2(F.lit("changed"), 256)).otherwise(manifest.row_digest(F.col("doc_id"), F.col("text")))
    got = manifest.manifest(frame, "source", "doc_id", manifest.row_digest(F.col("doc_id"), F.col("text")), found, levels).collect()
    leaf = {i: sha(f"{len(str(i))}:{i}{len(f'text {i}')}:text {i}" if i is not None else "-9:text None") for i, _ in rows}
    names = [None, "hot", "x", "é"]
    trees = [tree_by_hand([leaf[i] for i, s in rows if s == name]) for name in names]
    root = sha("".join(t[-1][0] for t in trees))
    assert len(got) == len(rows) and {r["root"] for r in got} == {root}
    assert all(r["leaf"] == leaf[r["doc_id"]] and r["subroot"] == trees[names.index(r["source"])][-1][0] for r in got)
    assert all((r["folded_root"] == root) == (r["doc_id"] is None or r["doc_id"] % 7 > 0) for r in got)
    changed = trees[1][0][:35] + [sha("changed")] + trees[1][0][36:]
    row = next(r for r in got if r["doc_id"] == 35)
    assert row["folded_root"] == sha("".join(t[-1][0] for t in (trees[0], tree_by_hand(changed), *trees[2:])))
    siblings = [trees[1][0][32:35] + trees[1][0][36:48], trees[1][1][:2] + trees[1][1][3:16], trees[1][2][1:], [t[-1][0] for t in trees if t is not trees[1]]]
    assert row["proof"] == "".join(map("".join, siblings))


def test_language_of_texts_it_has_not_seen(spark):
    rng = np.random.default_rng(5)
    letters = {"aa": "aeioulnrst", "bb": "aeiouzkwyx", "cc": "бгдежзиклм"}
    text = lambda lang: " ".join("".join(rng.choice(list(letters[lang]), rng.integers(2, 8))) for _ in range(rng.integers(3, 120)))
    rows = [(i, text(lang), lang, "kept") for i, lang in enumerate([*letters] * 150)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, lang_pred string")
    net = language.fit(frame.filter("doc_id < 300"))
    got = language.identify(frame.filter("doc_id >= 300"), net).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in got]) > 0.95 and all(0 < r["score"] <= 1 for r in got)
    odd = [None, "", "1234 !?", "x" * 100_000]
    judged = list(net.judge(odd))
    assert judged[:3] == [("und", 0.0)] * 3 and judged[3][0] in letters
    assert list(language.fit(frame.limit(0)).judge(["word"])) == [("und", 0.0)]


def test_slopes_of_the_network_equal_small_changes():
    rng = np.random.default_rng(1)
    net = language.train(["abc", "xyz"], ["a", "b"], passes=1)
    for name in ("vectors", "filters", "bias", "output", "output_bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    seen, y, ones = rng.integers(1, 256, (6, language.WINDOW)).astype(np.uint8), np.array([0, 1, 1, 0, 1, 0]), np.ones(6)
    slopes = language.gradients(net, seen, y, ones, np.ones(net.filters.shape))
    loss = lambda: -np.log(net.probabilities(seen)[np.arange(6), y]).mean()
    for weight, slope in zip((net.vectors, net.filters, net.bias, net.output, net.output_bias), slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, weight[at] = weight[at], weight[at] + 1e-6
        higher, weight[at] = loss(), before - 1e-6
        assert np.isclose((higher - loss()) / 2e-6, slope[at], rtol=1e-3)
        weight[at] = before


def test_empty_tables(docs):
    none = docs.limit(0)
    assert alignment.score_links(alignment.align_texts(none, A, B)).count() == 0
    assert manifest.manifest(none, "source", "doc_id", manifest.row_digest(F.col("text")), F.lit("")).count() == 0
