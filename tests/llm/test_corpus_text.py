"""Text helpers against plain restatements of their rules, without Spark. All texts are made up."""

import os
from pathlib import Path

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer as Reference

from ledgerflow.llm import bpe, nearest, pages, passages, quality, simhash, url_rules

VOCABULARY = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


@pytest.mark.parametrize("text", [
    "", " ", "a  b\n\n c \n d", "<|endoftext|>hi<|endoftext|>", "a" * 15, "don't we'll I'M", "日本語 テスト 🎉👩‍👩‍👧",
    "0123456789" * 5, "é" * 40, "the" * 50, "x\r\n\ty  z", "-" * 70 + " " * 9 + "end"])
def test_tokens_equal_the_reference_library(text):
    own, reference = bpe.tokenizer(VOCABULARY.read_bytes()), Reference.from_file(str(VOCABULARY))
    ids = reference.encode(text, add_special_tokens=False).ids
    assert own.encode(text) == ids
    assert own.decode(ids) == text


def test_simhash_follows_its_definition():
    words = "One two  THREE\tfour five".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("One two  THREE\tfour five", 3) == want
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0
    assert simhash.fingerprint("a b", 3) == xxhash.xxh64_intdigest("a b", 42)


def test_ring_budgets_lose_no_pair():
    rng = np.random.default_rng(1)
    for most in (1, 2, 3, 5):
        flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, most + 3), False)) for _ in range(2000)], np.uint64)
        held = np.any([simhash.holds_budgets(flips, start, most) for start in range(most + 1)], axis=0)
        assert (held == (np.bitwise_count(flips) <= most)).all()


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    position = nearest.hilbert_position(cells, 3)
    path = cells[np.argsort(position)]
    assert sorted(position) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_page_text_without_what_surrounds_it():
    page = ("<html><head><title>t</title><script>'</p>'</script></head><body><nav>menu</nav><div class='cookie-notice'>ok?</div>"
            "<article><h1>Tom &amp; Ann</h1><p>One\n <b>t</b>wo<br>three<p>four<div class=comments>nice!</div></article><footer>&copy;</footer>")
    assert pages.main_text(page) == "Tom & Ann One two three four"
    assert pages.main_text("<div>a</div><form>b</form><p>c") == "a c"
    assert pages.main_text(None) == pages.main_text("") == ""


def test_class_names_only_count_if_they_say_nothing_else():
    kept = "".join(f"<section class='{name}'>{i}</section>" for i, name in enumerate(("social-history", "menu-prices", "has-sidebar", "footer_notes_on_feet")))
    gone = "".join(f"<div class='{name}'>x</div>" for name in ("ad-slot-3", "user-comments", "cookie-notice", "share_buttons", "ad300x250", "related"))
    assert pages.main_text(f"<article>{kept}{gone}</article>") == "0 1 2 3"


def test_what_wraps_the_article_is_not_aside():
    article = "<article><h1>Tom</h1><p>One <math><mi>x</mi><mo>=</mo><mn>2</mn></math> two.</p><div class=comments>nice!</div></article>"
    around = f"<nav>a long menu of many words</nav>{article}<footer>foot</footer>"
    for page in (f"<body><form action='/'>{around}</form>", f"<div>Site</div><div class='content-sidebar'>{around}</div>",
                 f"<form><div class='content-sidebar'>{around}</div></form>"):
        assert pages.main_text(page) == "Tom One x=2 two."
    assert pages.main_text("<form><nav>menu</nav><h1>Tom</h1><p>One two three.</p></form>") == "Tom One two three."
    # comments that are articles themselves don't replace the text they stand under
    assert pages.main_text("<div>A text of some words</div><div class=comments><article>nice!</article><article>so true!</article></div>") == "A text of some words"


def test_units_are_cut_alike_inside_other_text():
    passage = " ".join(f"word{i * 7 % 61}" for i in range(60))
    alone, inside = passages.units(passage)[3], passages.units(f"Before it stands this, {passage} and after it that.")[3]
    assert len(set(alone) & set(inside)) >= len(alone) - 3
    assert passages.units("") == passages.units(" \n") == ([], [], [], [])


def test_url_rules_confirm_strings_when_digests_collide(tmp_path):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")]
    url_rules.RuleArray.write(rules, tmp_path, "r", digest=len)
    array = url_rules.RuleArray(tmp_path, "r", digest=len)
    found = url_rules.judge(["a.example.org", "example.org", "notorg", "x.com", ""], ["/es/1", "/en", "/", "/de/", "/"], array)
    assert [array.text(r) if r >= 0 else None for r in found] == ["example.org/es/", "org/", None, "com/de/", None]


def test_quality_separates_texts_it_has_not_seen():
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("aeioulnrst"), rng.integers(2, 8)))
    good = [" ".join(word() for _ in range(80)) + "." for _ in range(90)]
    bad = [" ".join(word().upper() + "!!" for _ in range(80)) for _ in range(90)]
    model = quality.QualityModel(quality.dictionary(good[:40], 4096), quality.dictionary(bad[:40], 4096))
    scorer = model.scorer()
    slope = quality.calibrated(np.array([scorer.difference(t) for t in good[40:60] + bad[40:60]]), np.array([1] * 20 + [0] * 20))
    scorer = quality.QualityModel(model.good, model.bad, *slope).scorer()
    assert np.mean([scorer.score(t) >= 0.5 for t in good[60:]] + [scorer.score(t) < 0.5 for t in bad[60:]]) > 0.95
    assert 0 <= scorer.score(None) == scorer.score("") <= 1
