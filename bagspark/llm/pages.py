"""Main text of web pages by wrapper induction.

Pages of one host come from one template.  Each page is reduced to a skeleton:
its tree of block elements, in which alike siblings are one node.  Skeletons
of a host are aligned by simple tree matching, and each node is judged over
all the host's pages: text that stays the same belongs to the template, slots
whose text varies hold content.  Elements that declare themselves as menus,
adverts, forms and the like are left out before that, unless they hold the
page's content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements that never hold article text.
SKIPPED = frozenset("head nav footer aside button select option textarea iframe object template dialog menu svg canvas audio video".split())
#: Words in a class, id or role that mark what surrounds an article.
MARKS = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus
    footer gdpr login menu modal nav navbar navigation newsletter notice pagination popup promo related search share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split())
#: Elements whose marks tell what else is on the page, not what they hold.
UNMARKED = frozenset("html body main article".split())
#: Elements that begin a block of their own; others are part of the running text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul head button select option textarea iframe object
    template svg canvas audio video""".split())
#: A start tag ends these open elements, up to the next element that can hold both.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
HOLDERS = frozenset("ul ol dl table article section div main body".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|title)\b[^>]*+>.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)([^>]*+)>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>"']++)""", re.I)
_HIDDEN = re.compile(r"\shidden(?:\s|=|/|\Z)|display\s*:\s*none", re.I)


class Block(NamedTuple):
    """A block of text and the path of elements that hold it."""

    path: tuple[str, ...]
    text: str


class Element(NamedTuple):
    """An open element: whether it is left out for certain, and the forms and marked elements around it, itself included."""

    tag: str
    label: str
    out: bool
    wrappers: tuple[int, ...]


def content_wrappers(anchors: list[tuple[str, bool, tuple[int, ...]]]) -> set[int]:
    """The forms and marked elements that hold a page's content, from the (tag, is a comment, wrappers) of each article, main and h1.

    Those around a main or h1 do.  Those around an article do unless another
    article stands outside: then they hold teasers.  Comments are often articles
    too; those around them only do if the page has nothing else.
    """
    kept = {w for tag, _, wrappers in anchors if tag != "article" for w in wrappers}
    outside = {tag for tag, _, wrappers in anchors if kept.issuperset(wrappers)}
    for _, comment, wrappers in anchors:
        if "article" not in outside and not (comment and outside):
            kept = kept.union(wrappers)
    return kept


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without those in skipped or marked elements.

    Marks on the page itself, on main and on articles say nothing about their
    text, and a form or marked element around the content is kept.
    """
    found: list[tuple[Block, tuple[int, ...]]] = []
    open_tags: list[Element] = []
    anchors: list[tuple[str, bool, tuple[int, ...]]] = []
    parts: list[str] = []

    def flush() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text and not (open_tags and open_tags[-1].out):
                found.append((Block(tuple(e.label for e in open_tags), text), open_tags[-1].wrappers if open_tags else ()))
            parts.clear()

    def close(tags: set[str] | frozenset[str], until: frozenset[str]) -> None:
        for k in range(len(open_tags) - 1, -1, -1):
            if open_tags[k].tag in tags:
                del open_tags[k:]
                return
            if open_tags[k].tag in until:
                return

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        if tag not in BLOCKS:
            if tag in ("br", "img", "wbr"):
                parts.append(" ")
            continue
        flush()
        if m[2] or m[5]:
            close({tag}, frozenset())
            continue
        close({"p"}, HOLDERS - {"body"})
        close(ENDS.get(tag, set()), HOLDERS)
        if tag == "hr":
            continue
        attributes = m[4] or m[7] or ""
        names = sorted({w.lower() for n in _NAMES.findall(attributes) for w in re.findall(r"[A-Za-z]+", n)}) if "=" in attributes else []
        out = (open_tags and open_tags[-1].out) or tag in SKIPPED or bool(attributes and _HIDDEN.search(attributes))
        out = out or (tag == "header" and not any(e.tag in ("article", "main") for e in open_tags))
        wrappers = open_tags[-1].wrappers if open_tags else ()
        if tag == "form" or (tag not in UNMARKED and not MARKS.isdisjoint(names)):
            wrappers = (*wrappers, m.start())
        if tag in ("article", "main", "h1") and not out:
            anchors.append((tag, not {"comment", "comments"}.isdisjoint(names), wrappers))
        open_tags.append(Element(tag, ".".join((tag, *names)), bool(out), wrappers))
    parts.append(page[at:])
    flush()
    kept = content_wrappers(anchors)
    return [block for block, wrappers in found if kept.issuperset(wrappers)]


class Node(NamedTuple):
    """An element of a skeleton."""

    label: str
    path: tuple[str, ...]
    children: dict[str, Node]


def skeleton(paths: list[tuple[str, ...]]) -> Node:
    """The tree of all ``paths``, children in order of appearance."""
    root = Node("", (), {})
    for path in paths:
        at = root
        for k, label in enumerate(path):
            at = at.children.setdefault(label, Node(label, path[:k + 1], {}))
    return root


def match_trees(a: Node, b: Node) -> tuple[int, list[tuple[tuple[str, ...], tuple[str, ...]]]]:
    """Simple tree matching: the most nodes that two trees share in order, and the pairs of their paths.

    Pairs of nodes wait on a stack for those of their children, so trees may be of any depth.
    """
    done: dict[tuple[int, int], tuple[int, list[tuple[Node, Node]]]] = {}
    todo = [(a, b)]
    while todo:
        x, y = todo[-1]
        rows, columns = (list(x.children.values()), list(y.children.values())) if x.label == y.label else ([], [])
        if waiting := [(p, q) for p in rows for q in columns if (id(p), id(q)) not in done]:
            todo += waiting
            continue
        todo.pop()
        best = [[(0, []) for _ in range(len(columns) + 1)] for _ in range(len(rows) + 1)]
        for i, p in enumerate(rows):
            for j, q in enumerate(columns):
                size = done[id(p), id(q)][0]
                options = [best[i][j + 1], best[i + 1][j]] + ([(best[i][j][0] + size, [*best[i][j][1], (p, q)])] if size else [])
                best[i + 1][j + 1] = max(options, key=lambda t: t[0])
        size, matched = best[-1][-1]
        done[id(x), id(y)] = (size + 1, matched) if x.label == y.label else (0, [])
    pairs, todo = [], [(a, b)] if done[id(a), id(b)][0] else []
    while todo:
        x, y = todo.pop()
        pairs.append((x.path, y.path))
        todo += reversed(done[id(x), id(y)][1])
    return done[id(a), id(b)][0], pairs


def template_slots(layouts: dict[str, dict[tuple[str, ...], tuple[int, int, bytes]]], least_pages: int, share: float) -> list[tuple[str, bytes]]:
    """Paths of a host's template with their constant texts, from the (pages, pages with the most common texts, these texts) of each path per layout.

    Layouts are aligned to the most frequent one and their counts added up.
    """
    frequent = max(layouts, key=lambda k: (max(n for n, _, _ in layouts[k].values()), k))
    reference = skeleton(list(layouts[frequent]))
    place, pages, same = {}, Counter(), {}
    for slots in layouts.values():
        to = {b: a for a, b in match_trees(reference, skeleton(list(slots)))[1]}
        for path, (n, most, texts) in slots.items():
            place[path] = at = to.get(path, path)
            pages[at] += n
            same.setdefault(at, Counter())[texts] += most
    # Every page of a layout has all its paths.
    total = sum(max(n for n, _, _ in slots.values()) for slots in layouts.values())
    constant = constant_slots({at: (pages[at], *max((n, texts) for texts, n in same[at].items())) for at in pages}, total, least_pages, share)
    return sorted((">".join(p), constant[at]) for p, at in place.items() if at in constant)


def constant_slots(slots: dict[tuple[str, ...], tuple[int, int, bytes]], total: int, least_pages: int, share: float) -> dict[tuple[str, ...], bytes]:
    """The slots that belong to the template of a host with ``total`` pages, and their constant texts.

    An element that holds any varying text is content as a whole, with all
    elements in it, so a line or list that many articles share stays.  Only the
    page itself holds template and content: where it has varying text of its
    own, elements in it are template if most of the host's pages have them.
    If nothing varies, nothing is template.
    """
    fixed = {p for p, (n, most, _) in slots.items() if n >= least_pages and most >= share * n}
    varying = {p[:k] for p in slots if p not in fixed for k in (len(p) - 1, len(p))}

    def content(path: tuple[str, ...]) -> bool:
        around = [path[:k] for k in range(len(path)) if path[:k] in varying]
        return any(a == path[:-1] or (a and a[-1].split(".")[0] not in ("html", "body")) for a in around) or bool(around and slots[path][0] < share * total)

    return {p: slots[p][2] for p in fixed if not content(p)} if varying else {}


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def induce_wrappers(pages: DataFrame, least_pages: int = 5, share: float = 0.8) -> DataFrame:
    """For each host, the paths of its template and the hashes of their texts: ``host`` and ``template``; hosts without one are absent.

    Every page counts.  Texts are counted per slot before they reach a host's
    group, which therefore grows with the variety of its layouts, not its pages.
    """
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                texts: dict[tuple[str, ...], list[bytes]] = {}
                for path, text in blocks(page or ""):
                    texts.setdefault(path, []).append(hash_text(text))
                layout = "\n".join(">".join(p) for p in texts)
                counts.update((host, layout, ">".join(p), b"".join(h)) for p, h in texts.items())
            host, layout, path, text = zip(*counts, strict=True) if counts else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(host, pa.string()), pa.array(layout, pa.string()), pa.array(path, pa.string()), pa.array(text, pa.binary()), pa.array(counts.values(), pa.int64())],
                                             ["host", "layout", "path", "texts", "n"])

    def induce(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        layouts: dict = {}
        for layout, path, n, most, texts in zip(rows["layout"], rows["path"], rows["n"], rows["most"], rows["texts"], strict=True):
            layouts.setdefault(layout, {})[tuple(path.split(">"))] = (n, most, bytes(texts))
        ordered = {name: {p: own[p] for p in (tuple(x.split(">")) for x in name.split("\n"))} for name, own in layouts.items()}
        return pd.DataFrame({"host": [key[0]], "template": [[{"path": p, "texts": t} for p, t in template_slots(ordered, least_pages, share)]]})

    counted = (pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(slots, "host string, layout string, path string, texts binary, n long")
               .groupBy("host", "layout", "path", "texts").agg(F.sum("n").alias("n"))
               .groupBy("host", "layout", "path").agg(F.sum("n").alias("n"), F.max(F.struct("n", "texts")).alias("top"))
               .select("host", "layout", "path", "n", F.col("top.n").alias("most"), "top.texts"))
    return counted.groupBy("host").applyInPandas(induce, "host string, template array<struct<path: string, texts: binary>>").where("size(template) > 0")


def hash_text(text: str) -> bytes:
    """A 64-bit hash of ``text``."""
    import xxhash

    return xxhash.xxh3_64_digest(text.encode("utf-8", "surrogatepass"))


def without_template(found: list[Block], template: list[dict]) -> list[Block]:
    """The blocks but for those whose own text is a constant one of their slot."""
    fixed = {(slot["path"], slot["texts"][k:k + 8]) for slot in template for k in range(0, len(slot["texts"]), 8)}
    return [b for b in found if (">".join(b.path), hash_text(b.text)) not in fixed] if fixed else found


def extract_pages(pages: DataFrame, least_pages: int = 5, share: float = 0.8) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points).

    ``pages`` has ``page_id``, ``url`` and ``html``.  Blocks are joined by line
    breaks in page order; white space inside a block becomes one space.  A null
    or empty page has an empty text.  Pages without a host are one host.  A host
    with fewer than ``least_pages`` pages, or whose pages are all alike, has no
    template, and only its marked elements are left out.
    """
    wrappers = induce_wrappers(pages, least_pages, share)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True):
                texts.append("\n".join(b.text for b in without_template(blocks(page or ""), template or [])))
            texts = [t.encode("utf-8", "replace").decode() for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    joined = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(wrappers, "host", "left")
    return joined.select("page_id", "url", "html", "template").mapInArrow(task, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
