"""Main text of web pages, without the templates of their sites.

A site repeats its menus, notices and adverts on page after page. Every
element of a page is hashed with all it contains, Spark counts on how many
pages of a host each hash occurs, and elements found on many of them are cut
out. An article can recur as well, so only pages whose text around the element
differs are counted, and neither what holds an article nor a long text that is half
of its page is ever template. What the markup itself declares to be no main text
goes in any case.
"""

from __future__ import annotations

import re
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fiscalflow.llm.frames import map_rows, stored, utf8

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*+)>|<[!?][^>]*>", re.S)
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
VERBATIM = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that hold text of the author's; a site's template does not consist of single ones within an article.
PROSE = INLINE | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "figcaption", "td", "th", "dt", "dd"}
MAIN = {"article", "main"}
HIDDEN = VERBATIM | {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "object", "canvas", "dialog", "menu"}
#: Whole names in the class, id or role of elements that are not main text.
HIDDEN_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "contentinfo", "cookie",
    "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies",
    "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: Other words that such names are often joined with. A name joined with others, as in no-sidebar or comments-open, says something else.
BEFORE = "site|page|main|global|top|bottom|left|right|blog|web|user|reader|post|article|google|side|cookie"
BEHIND = r"list|section|area|box|bar|form|wrap|wrapper|container|block|thread|banner|notice|inner|links?|menu|widget|slot|unit|\d+"
HIDDEN_NAME = re.compile(rf"(?:(?:{BEFORE})[-_])?(?:{'|'.join(sorted(HIDDEN_NAMES))})(?:[-_](?:{BEHIND}))*")
#: Headers of pages; within an article, a header has its title.
HEADER_NAME = re.compile(r"(?:(?:site|page|main|global|top|blog|web)[-_])?(?:header|masthead)(?:[-_](?:bar|inner|wrap|wrapper|container|top))?")
#: Characters up to which an element may be template even if it is most of a page.
NOTICE = 200
#: An element that starts one of these ends an open one of the same kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Element:
    __slots__ = ("tag", "sealed", "hidden", "main", "first", "parts", "around")

    def __init__(self, tag: str, sealed: bool, hidden: bool, main: bool, first: int, parts: list):
        self.tag, self.sealed, self.hidden, self.main, self.first, self.parts = tag, sealed, hidden, main, first, parts
        #: Whether it is or holds an article or main element.
        self.around = tag in MAIN


def read_page(html: str, template: frozenset[int] | set[int] = frozenset()) -> tuple[str, dict[int, int]]:
    """The main text of a page without the elements in ``template``, and the
    hashes of all its elements that a template may contain, each with a hash of
    the longest block around it."""
    blocks: list[tuple[bool, str]] = []
    line: list[str] = []
    marks: list[tuple[int, int, int]] = []
    open_ = [Element("", False, False, False, 0, [])]

    def end_block() -> None:
        if line:
            text = " ".join("".join(line).split())
            if text:
                blocks.append((open_[-1].main, text))
            line.clear()

    def close() -> None:
        top = open_[-1]
        if top.tag not in INLINE:
            end_block()
        open_.pop()
        mark = xxh64_intdigest("\0".join([top.tag, *top.parts]).encode("utf-8", "replace"))
        open_[-1].parts.append(f"{mark:x}")
        open_[-1].around |= top.around
        if not top.hidden and top.tag not in INLINE and not top.around and not (top.main and top.tag in PROSE):
            marks.append((mark, top.first, len(blocks)))
            if mark in template:
                del blocks[top.first :]

    def text(piece: str) -> None:
        if piece and not piece.isspace():
            open_[-1].parts.append(piece.strip())
        if piece and not open_[-1].hidden:
            line.append(unescape(piece) if "&" in piece else piece)

    at = 0
    while (found := TAG.search(html, at)) is not None:
        text(html[at : found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if any(e.tag == tag for e in open_[1:]):
                while open_[-1].tag != tag:
                    close()
                close()
            continue
        if tag not in INLINE:
            depth = len(open_) - 1
            while depth and open_[depth].tag in INLINE:
                depth -= 1
            if depth and (open_[depth].tag == "p" or open_[depth].tag in ENDS.get(tag, ())):
                while len(open_) > depth:
                    close()
            end_block()
        if tag in EMPTY:
            if tag == "br" and not open_[-1].hidden:
                line.append(" ")
            continue
        names = {w for m in NAMED.finditer(found[3]) for w in m[1].strip("\"'").lower().split()} if found[3] else ()
        above = open_[-1]
        sealed = above.sealed or tag in HIDDEN or tag == "header" and not above.main
        # Names hide neither the main text nor, for its sake, what it is in. An article within an article is a comment or the like.
        named = above.hidden or tag not in ("body", "html") and any(
            HIDDEN_NAME.fullmatch(n) or not above.main and HEADER_NAME.fullmatch(n) for n in names
        )
        if named and tag in MAIN and all(e.tag != "article" for e in open_):
            named = False
        open_.append(Element(tag, sealed, sealed or named, above.main or tag in MAIN, len(blocks), []))
        if tag in VERBATIM:
            end = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(html, at)
            open_[-1].parts.append(html[at : end.start() if end else len(html)])
            at = end.end() if end else len(html)
            close()
    text(html[at:] if not html.startswith("<", at) else "")
    while len(open_) > 1:
        close()
    end_block()
    declared = any(main for main, _ in blocks)
    return "\n".join(t for main, t in blocks if main or not declared), surroundings([t if main or not declared else "" for main, t in blocks], marks)


def surroundings(blocks: list[str], marks: list[tuple[int, int, int]]) -> dict[int, int]:
    """For every element in ``marks`` (hash, first block, block behind its last)
    with text, but less than half of the page's or no more than a notice has, a
    hash of the longest block outside it."""
    before, behind, size = [""], [""], [0]
    for text in blocks:
        before.append(max(before[-1], text, key=len))
        size.append(size[-1] + len(text))
    for text in reversed(blocks):
        behind.append(max(text, behind[-1], key=len))
    found = {}
    for mark, first, last in marks:
        own = size[min(last, len(blocks))] - size[min(first, len(blocks))]
        if 0 < own < max(size[-1] / 2, NOTICE):
            found[mark] = xxh64_intdigest(max(before[first], behind[len(blocks) - last], key=len).encode("utf-8", "replace"))
    return found


def host_of(url):
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def page_key(pages: DataFrame):
    """One key for all pages of a host with the same markup."""
    return F.xxhash64(host_of(pages["url"]), pages["html"])


def site_templates(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """``page, template``: for every page, by its key, the hashes of its
    elements that the host repeats with at least ``min_pages`` different texts
    around them. Copies of a page, and pages that share an article, are one."""
    signed = lambda x: x - (1 << 64) if x >> 63 else x

    def make():
        return lambda batch: {
            "host": batch["host"], "page": batch["page"],
            "marks": [[{"mark": signed(m), "around": signed(a)} for m, a in read_page(h.decode("utf-8", "replace"))[1].items()] for h in utf8(batch["html"])],
        }

    keyed = pages.select(host_of(F.col("url")).alias("host"), page_key(pages).alias("page"), "html")
    marks = map_rows(keyed, make, "host string, page long, marks array<struct<mark: long, around: long>>")
    marks = stored(marks.select("host", "page", F.inline("marks")).distinct(), "templates")
    common = marks.select("host", "mark", "around").distinct().groupBy("host", "mark").count().where(F.col("count") >= min_pages)
    return marks.join(common, ["host", "mark"]).groupBy("page").agg(F.collect_list("mark").alias("template"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page, one line
    per block, with white space inside a block turned into single spaces.

    Text inside an article or main element is taken alone if there is any.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments go, and so do the elements that the host repeats around
    different texts. An article stays if it recurs, and so do its paragraphs. A null or
    empty page gives an empty text. Pages without a host share one. Repeated
    rows stay; other columns are ignored.
    """
    templates = stored(site_templates(pages), "templates")
    joined = pages.select("page_id", "url", "html", page_key(pages).alias("page")).join(templates, "page", "left")

    def make():
        def apply(batch):
            texts = [
                read_page(h.decode("utf-8", "replace"), {m & (1 << 64) - 1 for m in t or ()})[0]
                for h, t in zip(utf8(batch["html"]), batch["template"].to_pylist())
            ]
            return {"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]}

        return apply

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_rows(joined.drop("page"), make, f"page_id {kind}, url string, text string, n_chars long")
