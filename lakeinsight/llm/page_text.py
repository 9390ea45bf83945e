"""Main text of web pages by wrapper induction.

Pages of one host come from the same templates. Each page's DOM tree is reduced to its layout (repeated siblings
once), and the layouts of a host are aligned by simple tree matching. Positions whose text is the same on all pages
belong to the template; positions whose text varies are slots. The slots outside of menus, adverts and the like
mark the part of the page that holds the article, and the text of that part is returned whole.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeinsight.llm.stored import python_ready, stored
from lakeinsight.llm.url_rules import url_host

_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>=]++|=\s*(?:\"[^\"]*\"|'[^']*'|))*)>", re.S)
_NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page. In the first ones, nothing but their own end tag is markup.
_RAW = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in "script style noscript title textarea iframe".split()}
_HIDDEN = frozenset("template select option button svg object canvas".split())
_BLOCK = frozenset("""html body p div h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre section
    article main header footer nav aside form fieldset figure figcaption address details summary hr center""".split())
#: Elements that end an open one of the same group, as HTML lets authors leave out its end tag.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
#: Tags of what surrounds an article, and whole names in class, id or role of what probably does.
_AROUND = frozenset("nav footer aside".split())
_AROUND_NAMES = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary
    contentinfo cookie cookies consent disqus footer header login masthead menu menubar modal nav navbar navigation newsletter notice notices pager
    pagination popup promo promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    comment-list comments-area cookie-banner cookie-consent cookie-notice main-menu main-nav main-navigation nav-links nav-menu post-navigation
    related-articles related-posts search-form share-buttons site-footer site-header site-nav site-navigation social-links widget-area""".split())
#: Of these, what may also hold the title within an article.
_HEADERS = frozenset("banner header masthead site-header".split())
#: Article elements below such a name are answers to the article, or others.
_OTHERS = re.compile(r"[. ](?:comment|related)")
#: Begins the names of elements that probably surround an article.
_DOUBTFUL = "!"


#: Elements nested deeper share the content of their ancestor at this depth, as in browsers, so trees stay shallow.
_DEEPEST = 400


class Node:
    """An element: its tag with class and role but no numbers, which may differ on every page, whether it surrounds articles, and its children and texts in order."""

    __slots__ = ("around", "items", "name", "tag")

    def __init__(self, tag: str, name: str, around: bool):
        self.tag, self.name, self.around, self.items = tag, name, around, []


@lru_cache(maxsize=65536)
def _kind(tag: str, attributes: str, inside: bool) -> tuple[str, bool]:
    named = [(of.lower(), (a or b or c).lower()) for of, a, b, c in _NAMES.findall(attributes)] if attributes else []
    lasting = " ".join(word for of, value in named if of != "id" for word in value.split() if not re.search(r"\d", word))
    names = {word for _, value in named for word in value.split()} & _AROUND_NAMES
    doubtful = tag == "form" or tag not in ("html", "body", "article", "main") and bool(names - _HEADERS if inside else names or tag == "header")
    return _DOUBTFUL * doubtful + (f"{tag}.{lasting}" if lasting else tag), tag in _AROUND


def parse(text: str) -> Node:
    """The tree of a page. Missing end tags are supplied; text of scripts, styles, forms' controls and comments is left out."""
    root = Node("html", "html", False)
    open_, at, last = [root], 0, text.rfind(">") + 1
    while tag := _TAG.search(text, at, last):  # no tag ends after the last sign of that kind
        if tag.start() > at:
            open_[-1].items.append(text[at:tag.start()])
        at = len(text) if tag[0].startswith("<!--") and not tag[0].endswith("-->") else tag.end()
        name = (tag[2] or "").lower()
        if not name or name in ("html", "head", "body"):  # what may stand in a head has no text, and anything else ends it
            continue
        if tag[1]:
            low = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == name or name == "p" and open_[i].tag in _HIDDEN), 0)
            if low and open_[low].tag == name:
                if len(open_) > _DEEPEST and name in _BLOCK:
                    open_[-1].items.append(Node("hr", "hr", False))
                del open_[low:]
            continue
        if name in _RAW:
            if not tag[3].endswith("/"):
                end = _RAW[name].search(text, at)
                at = end.end() if end else len(text)
            continue
        if name in _HIDDEN:  # open, but not in the tree; the end of a block around it ends it too
            if not tag[3].endswith("/"):
                open_.append(Node(name, name, False))
            continue
        if name in _VOID:
            open_[-1].items.append(Node(name, name, False))
            continue
        if name in _BLOCK:  # a block ends an open paragraph, with the inline elements in it
            low = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == "p" or open_[i].tag in _BLOCK or open_[i].tag in _HIDDEN), 0)
            if low and open_[low].tag == "p":
                del open_[low:]
        if name in _ENDS:
            low = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag in (*_ENDS[name], "ul", "ol", "dl", "table", *_HIDDEN)), 0)
            if low and open_[low].tag in _ENDS[name]:
                del open_[low:]
        inside = any(n.tag in ("article", "main") for n in open_)
        node = Node(name, *_kind(name, tag[3], inside))
        if name == "main":
            for outer in open_:
                outer.around = False
        if len(open_) > _DEEPEST:
            node.items = open_[-1].items
            node.items.append(Node("hr" if name in _BLOCK else "span", "hr", False))
        else:
            open_[-1].items.append(node)
        if not tag[3].endswith("/"):
            open_.append(node)
    if rest := text[at:].partition("<!--")[0]:
        open_[-1].items.append(rest)
    return root


def blocks(root: Node) -> Iterator[tuple[tuple[str, ...], str]]:
    """(path, text) of each block of text outside of menus, footers and asides; the path names the open block elements."""
    run: list[str] = []

    def end(path: tuple[str, ...]) -> Iterator[tuple[tuple[str, ...], str]]:
        text = " ".join(references.unescape("".join(run)).split())
        run.clear()
        if text:
            yield path, text

    stack = [(root, iter(root.items), (root.name,))]
    while stack:
        node, items, path = stack[-1]
        item = next(items, None)
        if item is None:
            stack.pop()
            if node.tag in _BLOCK or node.name[0] == _DOUBTFUL:
                yield from end(path)
        elif isinstance(item, str):
            run.append(item)
        elif item.tag == "br":
            run.append(" ")
        elif item.around or item.tag in _BLOCK or item.name[0] == _DOUBTFUL:
            yield from end(path)
            if not item.around:
                stack.append((item, iter(item.items), (*path, item.name)))
        else:
            stack.append((item, iter(item.items), path))


Tree = dict  # the layout of a page: element names to layouts


def layout(paths: list[tuple[str, ...]]) -> Tree:
    tree: Tree = {}
    for path in paths:
        at = tree
        for name in path:
            at = at.setdefault(name, {})
    return tree


def _alike(x: str, y: str) -> bool:
    (tag, _, words), (other, _, others) = x.partition("."), y.partition(".")
    return tag == other and (not words or not others or not set(words.split()).isdisjoint(others.split()))


def match_trees(a: Tree, b: Tree) -> tuple[int, list[tuple[tuple[str, ...], tuple[str, ...]]]]:
    """Simple tree matching: the largest number of nodes that can be paired, keeping order and descent, and the pairs.

    Nodes pair if their tags are equal and, where both have classes, they share one; equal names count for more.
    """
    left, right = list(a), list(b)
    best = np.zeros((len(left) + 1, len(right) + 1), dtype=np.int64)
    inner = {}
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            if x == y or _alike(x, y):
                score, pairs = match_trees(a[x], b[y])
                inner[i, j] = score + 2 + (x == y), [((x,), (y,)), *(((x, *p), (y, *q)) for p, q in pairs)]
            best[i + 1, j + 1] = max(best[i, j + 1], best[i + 1, j], best[i, j] + inner.get((i, j), (0,))[0])
    i, j, out = len(left), len(right), []
    while i and j:
        if best[i, j] == best[i - 1, j]:
            i -= 1
        elif best[i, j] == best[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            out += inner[i, j][1]
    return int(best[-1, -1]), out


def align(paths: list[tuple[str, ...]], reference: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """For each text position of a layout, its place in the reference layout; below the last element with a partner, its own names."""
    if paths == reference:
        return paths
    pair = {q: p for p, q in match_trees(layout(reference), layout(paths))[1]}
    paired = [next((n for n in range(len(p), 0, -1) if p[:n] in pair), 0) for p in paths]
    return [pair.get(p[:n], ()) + p[n:] for p, n in zip(paths, paired, strict=True)]


def _in_article(names: tuple[str, ...]) -> bool:
    return any(name.split(".")[0] in ("article", "main") for name in names) and not any(map(_OTHERS.search, names))


def surrounding(paths: list[tuple[str, ...]], weights: list[int]) -> set[tuple[str, ...]]:
    """The doubtful elements of a layout that do surround the article; ``weights`` are the lengths of varying text.

    An element does not if it holds the main element, more text in article elements than there is beside it, or, with no
    article element beside it, most of the text.
    """
    out = set()
    for outer in {p[:n + 1] for p in paths for n, name in enumerate(p) if name[0] == _DOUBTFUL}:
        depth, held, articles, beside, clear, main = len(outer), 0, 0, 0, 0, False
        for p, weight in zip(paths, weights, strict=True):
            if p[:depth] == outer:
                held += weight
                articles += weight * _in_article(p[depth - 1:])
                main |= any(name.split(".")[0] == "main" for name in p[depth:])
                continue
            own = p[next((n for n, (x, y) in enumerate(zip(p, outer, strict=False)) if x != y), min(len(p), depth)):]
            if _in_article(own):
                beside += weight
                clear += weight * all(name[0] != _DOUBTFUL for name in own)
        if not (main or articles > beside or not clear and 2 * held > sum(weights)):
            out.add(outer)
    return out


def article_positions(paths: list[tuple[str, ...]], varies: list[bool], lengths: list[int]) -> list[bool]:
    """Which text positions of a layout lie in the part with the article: the deepest element that holds all varying ones.

    What surrounds the article neither counts for that nor belongs to it.
    """
    around = surrounding(paths, [n * v for n, v in zip(lengths, varies, strict=True)] if any(varies) else lengths)
    inner = [not any(p[:n] in around for n in range(1, len(p) + 1)) for p in paths]
    slots = [p for p, v, i in zip(paths, varies, inner, strict=True) if v and i] or [p for p, i in zip(paths, inner, strict=True) if i]
    if not slots:
        return inner
    common = slots[0][:-1] if len(slots) == 1 else slots[0]
    for p in slots:
        common = common[:next((i for i, (x, y) in enumerate(zip(common, p, strict=False)) if x != y), min(len(common), len(p)))]
    return [i and p[:len(common)] == common for p, i in zip(paths, inner, strict=True)]


def positions(page: str) -> tuple[int, dict[str, list[str]], list[int], list[str]]:
    """The layout's hash, the texts at each of its positions, and the page's blocks in order: number of the position, and text."""
    found = list(blocks(parse(page)))
    texts: dict[str, list[str]] = {}
    for path, text in found:
        texts.setdefault("\t".join(path), []).append(text)
    number = {path: i for i, path in enumerate(texts)}
    return hash_text("\n".join(texts)), texts, [number["\t".join(path)] for path, _ in found], [text for _, text in found]


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, shape, keep): for each layout of a host, which of its text positions belong to the article.

    ``pages`` has host and html. Each layout is aligned with the most frequent one of its host, in a row of its own,
    and texts are compared per host and aligned position. A position varies if its texts differ, or if no second page
    has it.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for host, page in zip(batch["host"], batch["html"], strict=True):
                shape, texts, _, _ = positions(page)
                if texts:
                    seen = [hash_text("\n".join(t)) for t in texts.values()]
                    out.append((host, shape, hash_text(f"{shape} {seen}"), list(texts), seen, [sum(map(len, t)) for t in texts.values()]))
            yield pd.DataFrame(out, columns=["host", "shape", "page", "paths", "seen", "lengths"])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [[hash_text("\t".join(p)) for p in align(*([tuple(p.split("\t")) for p in x] for x in both))]
                    for both in zip(batch["paths"], batch["reference"], strict=True)]
            yield batch[["host", "shape", "paths"]].assign(places=keys)

    @F.pandas_udf("array<boolean>")
    def keep(paths: pd.Series, varies: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([article_positions([tuple(p.split("\t")) for p in ps], v.tolist(), n.tolist())
                          for ps, v, n in zip(paths, varies, lengths, strict=True)])

    found = stored(pages.select("host", "html").mapInPandas(
        read, "host string, shape long, page long, paths array<string>, seen array<long>, lengths array<long>"), "positions")
    layouts = stored(found.groupBy("host", "shape").agg(F.first("paths").alias("paths"), F.count("*").alias("n")), "layouts")
    reference = layouts.groupBy("host").agg(F.max_by("paths", F.struct("n", "shape")).alias("reference"))
    placed = stored(layouts.join(reference, "host").mapInPandas(place, "host string, shape long, paths array<string>, places array<long>"), "placed")
    texts = found.select("host", "shape", "page", F.posexplode(F.arrays_zip("seen", "lengths")).alias("i", "text")) \
        .select("host", "shape", "page", "i", "text.seen", "text.lengths").groupBy("host", "shape", "i") \
        .agg(F.min("seen").alias("low"), F.max("seen").alias("high"), F.min("page").alias("one"), F.max("page").alias("other"),
             F.sum("lengths").alias("length"))
    texts = stored(texts.join(placed.select("host", "shape", F.posexplode("places").alias("i", "place")), ["host", "shape", "i"]), "texts")
    slots = texts.groupBy("host", "place").agg(((F.min("low") != F.max("high")) | (F.min("one") == F.max("other"))).alias("varies"))
    varies = texts.join(slots, ["host", "place"]).groupBy("host", "shape") \
        .agg(F.sort_array(F.collect_list(F.struct("i", "varies", "length"))).alias("slots"))
    return placed.join(varies, ["host", "shape"]).select("host", "shape", keep("paths", "slots.varies", "slots.length").alias("keep"))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """A row per row of ``pages``: id, url and ``text``, the blocks of the article joined by empty lines (empty if none).

    Null pages are empty. A position counts as template only where at least two different pages of a host show the
    same text there; a host with a single page has no template, and all its text outside of menus and the like stays.
    """
    python_ready(pages.sparkSession)
    kind = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), url_host(F.col(url_col)).alias("host"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    known = stored(wrappers(rows), "wrappers")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [positions(page) for page in batch["html"]]
            yield batch[["id", "url", "host"]].assign(shape=[f[0] for f in found], at=[f[2] for f in found], texts=[f[3] for f in found])

    return rows.mapInPandas(read, f"id {kind}, url string, host string, shape long, at array<int>, texts array<string>") \
        .join(known, ["host", "shape"], "left") \
        .select(F.col("id").alias(id_col), "url", F.expr("array_join(filter(texts, (t, i) -> keep[at[i]]), '\n\n')").alias("text"))


def hash_text(text: str) -> int:
    """A 64-bit hash that is the same in every process."""
    import hashlib
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
