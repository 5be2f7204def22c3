"""Main text of web pages, without what a site repeats on its pages.

Every element's subtree is hashed: its tag, class and id, its text and its
children. Spark counts on how many different pages of a host each subtree occurs,
where copies of a page count once; those that a good part of them share are its template
and are deleted, as are the elements that mark themselves as menus, adverts, forms
and the like, which also settles hosts of few pages. What is left of the page's
article, or of the whole page if it marks none, is its text.
"""

from __future__ import annotations

import html
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.url_rules import url_host
from ledgerflow.sinks.checkpoints import materialize

TOKEN = regex.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", regex.S)
ATTRIBUTE = regex.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", regex.I)
# elements without content, elements whose content is no markup, and elements that don't break a block
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe svg object".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark math meta mfrac mi mn mo mrow ms msqrt mstyle msub msubsup msup mtext link q rp rt ruby s samp semantics small span strike strong sub sup time tt u var wbr".split())
# elements that a start tag of the same group ends
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ASIDE_TAGS = RAW | frozenset("nav aside footer form button select dialog menu head".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice notices alert popup modal newsletter subscribe signup login menu menus nav navbar navigation breadcrumb breadcrumbs sidebar footer comment comments reply replies disqus share sharing social related widget pagination pager toolbar".split())
# elements that never wrap a page, however much text they hold
LISTS = frozenset("nav aside footer button select dialog menu".split())
SITE_NAMES = frozenset("header masthead topbar".split())
# words that say where or how large a box is, not what it holds
PLACING_WORDS = frozenset("area article bar block body bottom box button buttons container content entry fixed form global group inner item items layer left links list main media outer overlay page panel post posts primary right row secondary section site slot sticky text top unit user web wrap wrapper x zone".split())


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    aside: bool
    in_article: bool
    key: str
    parts: list = field(default_factory=list)
    digest: int = 0


def marks_aside(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether an element says by its tag, role, class or id that it isn't main text.

    A name counts if it says nothing else: ``ad-slot-3`` and ``user-comments`` do, but
    ``social-history`` and ``menu-prices`` may be headings of an article's own parts.
    """
    if tag in ASIDE_TAGS or attributes.get("role", "").lower() in ASIDE_ROLES or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main") or tag == "article" and not in_article:
        return False
    names = ASIDE_NAMES if in_article else ASIDE_NAMES | SITE_NAMES
    for name in (attributes.get("class", "") + " " + attributes.get("id", "")).lower().split():
        words = [w for w in regex.split(r"[-_\d]+", name) if w]
        if names.intersection(words) and names.union(PLACING_WORDS).issuperset(words):
            return True
    return False


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The elements of a page, and its text in order as (element, text); a block's end is ``"\\n"``.

    Unclosed and misplaced tags are closed where a browser would roughly do so.
    """
    root = Element("", -1, False, False, "")
    elements, open_now, out, at = [root], [0], [], 0

    def close(depth: int) -> None:
        while len(open_now) > depth:
            done = elements[open_now.pop()]
            done.digest = xxhash.xxh3_64_intdigest("\x1f".join([done.key, *done.parts]).encode("utf-8", "replace")) - (1 << 63)
            elements[open_now[-1]].parts.append(str(done.digest))

    def text(piece: str) -> None:
        if piece:
            piece = html.unescape(piece)
            out.append((open_now[-1], piece))
            elements[open_now[-1]].parts.append(" ".join(piece.split()))

    def depth_of(tags: set[str], within: frozenset[str] = frozenset()) -> int | None:
        for depth in range(len(open_now) - 1, 0, -1):
            if elements[open_now[depth]].tag in tags:
                return depth
            if elements[open_now[depth]].tag in within:
                return None
        return None

    while token := TOKEN.search(page, at):
        text(page[at:token.start()])
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        block = tag not in INLINE
        if block:
            out.append((open_now[-1], "\n"))
        if token[1]:
            if (depth := depth_of({tag})) is not None:
                close(depth)
            continue
        if tag in VOID:
            continue
        ended = SIBLINGS.get(tag) or ({"p"} if block else set())
        bounds = frozenset({"ul", "ol", "dl", "table", "select"}) if tag in SIBLINGS else frozenset({"button", "td", "th"})
        if ended and (depth := depth_of(ended, bounds)) is not None:
            close(depth)
        given = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(token[3])} if "=" in token[3] else {}
        above = elements[open_now[-1]]
        elements.append(Element(tag, open_now[-1], marks_aside(tag, given, above.in_article),
                                above.in_article or tag == "article", f"{tag} {given.get('class', '')} {given.get('id', '')}"))
        open_now.append(len(elements) - 1)
        if tag in RAW and not token[3].endswith("/"):
            end = regex.compile(rf"</{regex.escape(tag)}\b[^>]*>", regex.I).search(page, at)
            at = end.end() if end else len(page)
            close(len(open_now) - 1)
    # what looks like a tag that the page's end cuts off isn't text
    text(regex.sub(r"<[a-zA-Z/!][^>]*\Z", "", page[at:]))
    close(1)
    _set_aside(elements, out)
    return elements, out


def _set_aside(elements: list[Element], texts: list[tuple[int, str]]) -> None:
    """Pass the marks of aside elements on to all that they hold, except of those that wrap the page's main part.

    If no article stands outside marked elements, one that holds an article longer
    than all unmarked text is a wrapper, such as a form around the whole page. So is
    one without an article that holds most of the page's text.
    """
    held, article = [0] * len(elements), [0] * len(elements)
    for i, piece in texts:
        held[i] += len(piece.strip())
    for i in range(len(elements) - 1, 0, -1):
        e = elements[i]
        if e.tag == "article":
            article[i] = held[i]
        held[e.parent] += held[i]
        article[e.parent] = max(article[e.parent], article[i])
    while True:
        outermost = [0] * len(elements)
        for i, e in enumerate(elements[1:], 1):
            outermost[i] = outermost[e.parent] or (i if e.aside else 0)
        marked = [i for i, o in enumerate(outermost) if i and i == o]
        if not marked or any(e.tag == "article" and held[i] and not outermost[i] for i, e in enumerate(elements)):
            break
        most = max(marked, key=lambda i: (article[i], held[i]))
        unmarked = held[0] - sum(held[i] for i in marked)
        if not (article[most] > unmarked if article[most] else held[most] * 2 > held[0] and elements[most].tag not in LISTS):
            break
        elements[most].aside = False
    for e, o in zip(elements, outermost):
        e.aside = o > 0


def template_candidates(page: str) -> tuple[int, set[int]]:
    """A digest of the page's text, and those of its subtrees that hold text and aren't set aside anyway."""
    elements, texts = parse(page)
    content = xxhash.xxh3_64_intdigest(_left(elements, texts, frozenset()).encode("utf-8", "replace")) - (1 << 63)
    return content, {e.digest for e in elements[1:] if e.parts and not e.aside and e.tag not in INLINE and e.tag not in ("html", "body", "main", "article")}


def main_text(page: str | None, template: frozenset[int] | set[int] = frozenset()) -> str:
    """Text of the article, or of the page if it has none, without template and aside elements.

    White space within a block becomes one space, and so do the ends of blocks.
    """
    return _left(*parse(page or ""), template)


def _left(elements: list[Element], texts: list[tuple[int, str]], template: frozenset[int] | set[int]) -> str:
    dropped = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        dropped[i] = dropped[e.parent] or e.aside or e.digest in template
    articles = any(e.in_article and not dropped[i] for i, e in enumerate(elements))
    return " ".join("".join(t if t != "\n" else " " for i, t in texts if not dropped[i] and (elements[i].in_article or not articles)).split())


def site_templates(pages: DataFrame, share: float, least_pages: int) -> DataFrame:
    """``host`` and ``template``, the digests on at least ``share`` of its pages and ``least_pages`` pages.

    Pages of a host with the same text count as one, or the parts of an article that
    stands under many urls would pass for template.
    A page has few subtrees, so few can be on a given share of pages: the array is
    bounded by the mean number of subtrees of a page, divided by ``share``.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, contents, digests = [], [], []
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                content, found = template_candidates(page.as_py() or "")
                hosts += [host] * (len(found) + 1)
                contents += [content] * (len(found) + 1)
                digests += [None, *found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(contents, pa.int64()), pa.array(digests, pa.int64())], ["host", "content", "digest"])

    subtrees = pages.select("host", "html").mapInArrow(hashed, "host string, content bigint, digest bigint").distinct()
    counts = materialize(subtrees.groupBy("host", "digest").count())
    sizes = counts.filter("digest IS NULL").select("host", F.col("count").alias("pages"))
    common = counts.filter(F.col("digest").isNotNull() & (F.col("count") >= least_pages)).join(sizes, "host").filter(
        F.col("count") >= F.col("pages") * share)
    return materialize(common.groupBy("host").agg(F.collect_list("digest").alias("template")))


def extract_text(pages: DataFrame, share: float = 0.2, least_pages: int = 10) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``.

    ``pages`` has ``url`` and ``html``. A subtree on at least ``share`` of a host's
    different pages, and on ``least_pages``, is template; a much lower share would also
    take short paragraphs that articles happen to have in common. Null urls share one nameless host. Null
    and empty pages have an empty text. A column named ``text`` is replaced.
    """
    hosted = pages.drop("text").withColumn("_host", url_host("url"))
    templates = site_templates(hosted.select(F.col("_host").alias("host"), "html"), share, least_pages)
    joined = hosted.join(templates.withColumnRenamed("host", "_host"), "_host", "left").drop("_host")
    schema = T.StructType([*joined.drop("template").schema, T.StructField("text", T.StringType())])
    at = schema.fieldNames().index("html")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), set(template.as_py() or ()))
                     for page, template in zip(batch.column(at), batch.column(batch.num_columns - 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], schema.fieldNames())

    return joined.select(*schema.fieldNames()[:-1], "template").mapInArrow(extracted, schema)
