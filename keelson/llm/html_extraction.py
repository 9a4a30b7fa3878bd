"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Each page's tree of block elements is
aligned with those of some pages of its host by simple tree matching.  Text that
stands in the same slot of nearly all pages of the host belongs to the template;
slots whose text varies hold content.  An element with varying paragraphs or headings is content as
a whole, also where other pages repeat one of its paragraphs.  Elements that are
never content, such as menus, forms and adverts, are left out before the
alignment, because their text often varies as well.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.tables import read_table, stored

#: Elements that start a new block of text, and with it end a paragraph.
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements without content that stand in running text and do not interrupt it.
_HIDDEN = frozenset("button datalist iframe noscript script select style svg template textarea title".split())
#: Elements that never hold content, and whole class names, ids and roles that mark others as such.
_NEVER = _HIDDEN | frozenset("aside dialog footer form head nav".split())
_NAMES = frozenset("""ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice notices popup modal
newsletter subscribe menu nav navbar navigation breadcrumb breadcrumbs sidebar widget footer header masthead comment comments replies disqus related
share social cookie-notice cookie-banner cookie-consent site-header site-footer page-footer main-nav main-menu nav-menu site-navigation
main-navigation widget-area comment-list comments-area comment-respond related-posts share-buttons social-links social-share
contentinfo complementary disqus_thread""".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CLOSED_BY_SAME = frozenset("dd dt li p td th tr".split())
#: Parts of running text: where they vary, the element around them is content.
_RUNNING = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre td th tr".split())
#: The page as a whole, which is never content as a whole.
_WHOLE = ("", "html", "body")
#: Pages of a host whose trees all its pages are aligned with.
_SAMPLES = 4
#: Share of the pages with a slot that hold a text if it belongs to the template.
_NEARLY_ALL = 0.9

#: Where markup begins; other "<" are text.
_MARKUP = re.compile(r"<[A-Za-z/!?]")
#: A whole tag.  Possessive quantifiers read each character once, however broken the page is.
_TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')?+|[^>=]++)*+)>""")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+""")
_RAW_END = {tag: re.compile(rf"(?i)</{tag}(?=[\s/>])") for tag in ("script", "style")}


class _Node:
    """An element, with the slot that it takes in the page's tree."""

    __slots__ = ("begun", "hidden", "label", "main", "named", "never", "region", "slot", "tag", "up")

    def __init__(self, up: _Node | None = None, tag: str = "", label: str = "", named: bool = False):
        self.up, self.tag, self.label, self.named = up, tag, label, named
        self.hidden: bool = tag in _HIDDEN or up is not None and up.hidden
        self.main = self.never = self.begun = self.region = False
        self.slot: _Slot | None = None

    def above(self) -> Iterator[_Node]:
        """The elements around this one, from the inside."""
        node = self.up
        while node is not None:
            yield node
            node = node.up


class _Slot:
    """Elements of one label below one slot, with the hashes of their texts and of those that belong to the template."""

    __slots__ = ("kids", "label", "number", "shared", "texts", "up")

    def __init__(self, label: str, number: int, up: int):
        self.label, self.number, self.up = label, number, up
        self.kids: dict[str, _Slot] = {}
        self.texts: set[int] = set()
        self.shared: set[int] | None = None


class _Page:
    """Elements and slots of a page in page order, and the text blocks that can be content.

    A block has its element, the hash of its text, the text, and whether it
    stands in a marked article.
    """

    def __init__(self, html: str):
        self.root = _Node()
        self.open, self.parts, self.found, self.nodes = [self.root], [], [], []
        self.n_open: Counter[str] = Counter()
        self._read(html)
        self._flush()
        self._keep_articles()
        self.slots = [_Slot("", 0, -1)]
        self.root.slot = self.slots[0]
        for node in self.nodes:
            up = node.up
            node.never = up.never or node.named or node.tag in _NEVER or node.tag == "header" and not up.main
            node.main = not node.never and (up.main or node.tag in ("article", "main"))
            if not node.never:
                alike = up.slot.kids
                if node.label not in alike:
                    alike[node.label] = _Slot(node.label, len(self.slots), up.slot.number)
                    self.slots.append(alike[node.label])
                node.slot = alike[node.label]
        self.blocks = []
        for node, text in self.found:
            if not node.never:
                self.blocks.append((node, zlib.crc32(text.encode("utf-8", "replace")), text, node.main))
                node.slot.texts.add(self.blocks[-1][1])

    def _read(self, html: str) -> None:
        """Read tags and text; a tag, comment or script that never ends takes the rest of the page, as in browsers."""
        at = 0
        while found := _MARKUP.search(html, at):
            start = found.start()
            self._text(html[at:start])
            tag = _TAG.match(html, start) if html[start + 1] not in "!?" else None
            if tag:
                at, name = tag.end(), tag[2].lower()
                if tag[1]:
                    self._end(name)
                    continue
                self._start(name, tag[3])
                if name in _RAW_END:
                    end = _RAW_END[name].search(html, at)
                    if not end:
                        return
                    at = end.start()
            elif html[start + 1].isalpha() or html[start + 1] == "/" and html[start + 2:start + 3].isalpha():
                return
            else:
                end = "-->" if html.startswith("<!--", start) else ">"
                at = html.find(end, start + 2) + len(end)
                if at < len(end):
                    return
        self._text(html[at:])

    def _keep_articles(self) -> None:
        """Take back names that would drop the article or its headline.

        Articles in named elements are teasers or comments if another one stands
        outside them.
        """
        # Nearest named element, article and main element that each element is or stands in.
        around: dict[int, tuple] = {id(self.root): (None, None, None)}
        tops: dict[str, list[tuple]] = {"article": [], "main": []}
        headlines = []
        for node in self.nodes:
            named, article, main = around[id(node.up)]
            marked = article or main
            if marked and (node.tag in _HEADINGS or node.tag == "p"):
                if not marked.begun and node.tag in _HEADINGS:
                    headlines.append((node, marked))
                marked.begun = True
            named = node if node.named else named
            if node.tag in tops and not article:
                tops[node.tag].append((node, named, main))
            around[id(node)] = named, node if node.tag == "article" and not article else article, node if node.tag == "main" else main
        for tag, found in tops.items():
            if all(named for _, named, _ in found):
                done = set()
                for node, _, main in found:
                    if main or tag == "main" or not tops["main"]:
                        for x in (node, *node.above()) if id(node.up) not in done else (node,):
                            x.named = False
                            done.add(id(x))
        for node, marked in headlines:
            for x in (node, *node.above()):
                if x is marked:
                    break
                x.named = False

    def _text(self, text: str) -> None:
        if text and not self.open[-1].hidden:
            self.parts.append(unescape(text))

    def _flush(self) -> None:
        """End the block of text of the innermost element that is not hidden."""
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.found.append((next(node for node in reversed(self.open) if not node.hidden), text))

    def _close_from(self, i: int) -> None:
        self.n_open.subtract(node.tag for node in self.open[i:])
        del self.open[i:]

    def _start(self, tag: str, attributes: str) -> None:
        top = self.open[-1]
        if tag == "br":
            self.parts.append(" ")
        if tag not in _BLOCKS and (tag not in _HIDDEN or tag == "svg" and attributes.endswith("/")):
            return
        if tag in _BLOCKS and not top.hidden:
            self._flush()
            for closed in ("p", tag):
                if top.tag == closed and closed in _CLOSED_BY_SAME:
                    self._close_from(-1)
                    top = self.open[-1]
        if tag == "hr":
            return
        words = [(m[1].lower(), w) for m in _ATTRIBUTE.finditer(attributes) for w in unescape(m[2] or m[3] or m[4] or "").split()]
        named = tag != "body" and any(k in ("class", "id", "role") and w.lower() in _NAMES for k, w in words)
        kinds = " ".join(w for k, w in words if k == "class" and tag != "body" and w.isalpha())
        self.open.append(_Node(top, tag, f"{tag}.{kinds}", named))
        self.nodes.append(self.open[-1])
        self.n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if self.n_open[tag]:
            i = next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag)
            if not self.open[i].hidden:
                self._flush()
            self._close_from(i)
        elif tag in _BLOCKS and not self.open[-1].hidden:
            self._flush()


def _in_order(kids: list[tuple[int, int]]) -> list[int]:
    """Numbers of the kids of greatest total size whose places in the template increase; ``kids`` lists place and size."""
    places: list[int] = []
    best: list[tuple[int, int]] = []
    before = []
    for n, (place, size) in enumerate(kids):
        at = bisect_left(places, place)
        total, last = best[at - 1] if at else (0, -1)
        before.append(last)
        beaten = at
        while beaten < len(best) and best[beaten][0] <= total + size:
            beaten += 1
        places[at:beaten], best[at:beaten] = [place], [(total + size, n)]
    chosen, n = [], best[-1][1] if best else -1
    while n >= 0:
        chosen.append(n)
        n = before[n]
    return chosen


def _match(page: _Slot, template: list[tuple[dict[str, int], list[int]]]) -> list[tuple[_Slot, int]]:
    """Simple tree matching: the most slots of two trees that can be paired in order, with their numbers in the template.

    The slots below one slot have different labels, so each has one possible
    partner once the slots above are paired.
    """
    pairs, below = [(page, 0)], []
    for slot, number in pairs:
        others, first = template[number][0], len(pairs)
        pairs.extend((kid, others[label]) for label, kid in slot.kids.items() if label in others)
        below.append((first, len(pairs)))
    sizes, chosen = [1] * len(pairs), [[]] * len(pairs)
    for i in range(len(pairs) - 1, -1, -1):
        first, last = below[i]
        if first < last:
            chosen[i] = [first + n for n in _in_order([(pairs[j][1], sizes[j]) for j in range(first, last)])]
            sizes[i] += sum(sizes[j] for j in chosen[i])
    kept = [0]
    for i in kept:
        kept.extend(chosen[i])
    return [pairs[i] for i in kept]


@lru_cache(maxsize=256)
def _tree(template: str) -> list[tuple[dict[str, int], list[int]]]:
    """The slots of a template: numbers of the slots below by label, and texts."""
    slots: list[tuple[dict[str, int], list[int]]] = []
    for number, (label, up, texts) in enumerate(json.loads(template)):
        slots.append(({}, texts))
        if number:
            slots[up][0][label] = number
    return slots


def _aligned(page: _Page, i: int, template: str) -> list[tuple[_Slot, int, list[int]]]:
    """Slots of ``page`` that match one of the ``i``-th template, with a number for that slot and its texts.

    The lower 32 bits of the number are free for a text's hash.
    """
    tree = _tree(template)
    return [(slot, (i << 60) + (number << 32), tree[number][1]) for slot, number in _match(page.slots[0], tree)]


def _learn(page: _Page, templates: list[str], common: set[int] | None) -> bool:
    """Note in the page's slots which texts belong to the template; False if no template differs from the page."""
    learned = False
    for i, template in enumerate(templates):
        pairs = _aligned(page, i, template)
        if any(slot.texts != set(texts) for slot, _, texts in pairs):
            learned = True
            for slot, number, texts in pairs:
                if common is None:
                    slot.shared = (slot.texts if slot.shared is None else slot.shared).intersection(texts)
                else:
                    slot.shared = (slot.shared or set()).union(t for t in texts if number + t in common)
    return learned


def _content(page: _Page) -> list[tuple[_Node, int, str, bool]]:
    """Blocks that vary between the host's pages, and those that share an element with varying paragraphs."""
    varying = [b[1] not in (b[0].slot.shared or ()) for b in page.blocks]
    for (node, *_), varies in zip(page.blocks, varying):
        if varies and node.tag not in _WHOLE:
            (node.up if node.tag in _RUNNING and node.up.tag not in _WHOLE else node).region = True
    for node in page.nodes:
        node.region = node.region or node.up.region
    return [b for b, varies in zip(page.blocks, varying) if varies or b[0].region]


def main_text(html: str | None, templates: list[str], common: set[int] | None = None) -> str:
    """Content blocks of ``html`` in page order, one to a line.

    ``templates`` are the block trees of pages of the same host, and ``common`` the
    texts in their slots that nearly all pages of the host hold; without it, those
    that all templates share.  If content was
    found inside a marked article, what varies outside it is left out.  Without a
    template that differs from the page, or if nothing varies, the marked article
    counts as content; a page with neither template nor article is kept whole.
    """
    page = _Page(html or "")
    blocks = page.blocks
    found = _content(page) if _learn(page, templates, common) else blocks
    marked = [b for b in found if b[3]] or [b for b in blocks if b[3]]
    return "\n".join(b[2] for b in marked or found)


def _skeleton(html: str | None) -> str:
    return json.dumps([(slot.label, slot.up, sorted(slot.texts)) for slot in _Page(html or "").slots], separators=(",", ":"))


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1)), F.lit(""))


def host_templates(pages: DataFrame, key: str, url: str, html: str) -> DataFrame:
    """``host`` and ``templates``: the block trees of up to four pages with content of every host.

    The pages are chosen by a hash of their key, so the choice does not depend on
    order; hosts are sampled by partial aggregation, however many pages they have.
    """
    @F.pandas_udf("string")
    def skeleton(pages: pd.Series) -> pd.Series:
        return pd.Series([_skeleton(h) for h in pages], dtype=object)

    pages = pages.where(F.length(html) > 0)
    pick = F.xxhash64(key, url).alias("pick")
    # Flipping the top bits gives each sample its own order of hashes; flipping them back gives the hash.
    flips = [F.lit((i << 62) - (2**64 if i > 1 else 0)).cast("bigint") for i in range(_SAMPLES)]
    chosen = pages.select(_host(F.col(url)).alias("host"), pick).groupBy("host").agg(
        F.array(*[F.min(F.col("pick").bitwiseXOR(f)).bitwiseXOR(f) for f in flips]).alias("picks"))
    chosen = chosen.select("host", F.explode(F.array_distinct("picks")).alias("pick"))
    picked = pages.select(_host(F.col(url)).alias("host"), pick, F.col(html).alias("html"))
    trees = picked.join(chosen, ["host", "pick"], "left_semi").groupBy("host", "pick").agg(F.min("html").alias("html"))
    return trees.select("host", skeleton("html").alias("tree")).groupBy("host").agg(F.collect_list("tree").alias("templates"))


def _with_templates(pages: DataFrame, url: str, templates: DataFrame) -> DataFrame:
    return pages.withColumn("_host", _host(F.col(url))).join(templates, "_host", "left")


def _common_texts(pages: DataFrame, html: str) -> DataFrame:
    """``_host`` and ``_common``: texts in slots of its templates that nearly all its pages with the slot hold.

    All ``pages`` are counted; they have ``_host`` and ``_templates``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n: Counter[tuple] = Counter()
            for values in zip(*batch.columns):
                host, page, templates = (v.as_py() for v in values)
                parsed = _Page(page)
                for i, template in enumerate(templates):
                    for slot, number, texts in _aligned(parsed, i, template):
                        if texts:
                            n[host, number, None] += 1
                            n.update((host, number, t) for t in slot.texts.intersection(texts))
            hosts, slots, texts = zip(*n) if n else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(slots, pa.int64()), pa.array(texts, pa.int64()),
                                              pa.array(n.values(), pa.int64())], names=["_host", "slot", "text", "n"])

    held = pages.where(F.length(html) > 0).select("_host", html, "_templates").mapInArrow(count, "_host string, slot long, text long, n long")
    held = held.groupBy("_host", "slot", "text").agg(F.sum("n").alias("n"))
    slots = held.groupBy("_host", "slot").agg(F.max(F.when(F.col("text").isNull(), F.col("n"))).alias("pages"),
                                              F.collect_list(F.struct("text", "n")).alias("texts"))
    texts = slots.select("_host", "slot", "pages", F.explode("texts").alias("t")).where(
        F.col("t.text").isNotNull() & (F.col("t.n") > 1) & (F.col("t.n") >= _NEARLY_ALL * F.col("pages")))
    return texts.groupBy("_host").agg(F.collect_list(F.col("slot") + F.col("t.text")).alias("_common"))


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in ``out``; null and empty pages give an empty text."""
    @F.pandas_udf("string")
    def extract(html: pd.Series, templates: pd.Series, common: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, [] if t is None else list(t), set() if c is None else set(c.tolist()))
                          for h, t, c in zip(html, templates, common)], dtype=object)

    templates = stored(host_templates(pages, key, url, html), "templates").toDF("_host", "_templates")
    common = _common_texts(_with_templates(pages, url, templates), html)
    learned = stored(templates.join(common, "_host", "left"), "template-texts")
    joined = _with_templates(pages, url, learned)
    return joined.withColumn(out, extract(html, "_templates", "_common")).drop("_host", "_templates", "_common")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    texts = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
