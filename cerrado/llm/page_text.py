"""The article of a web page, found as the best-scoring stretch of its words and tags.

Words count for a stretch and tags against it. The weights are log odds learned
from pages that mark their article themselves (``<article>`` or ``<main>``):
how much more often a kind of tag, or a word inside or outside links, stands in
articles than elsewhere. One pass over a page finds the contiguous stretch with
the largest sum. Parts that say by their tag, role, class or id that they are
menus, notices, adverts, forms or comments are left out wherever they stand,
unless they hold most of the page's words: then they wrap the article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cerrado.llm.stored import stored
from cerrado.llm.wordhash import slices

# As in HTML, a quote only opens a value after an equals sign; elsewhere it is an ordinary character.
ATTRIBUTE = r"""[\s/]++|=?+[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+|="""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<cdata>.*?)\]\]>|<[!?][^>]*>"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:{ATTRIBUTE})*+)>", re.DOTALL)
NAMING = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.IGNORECASE)
PART = re.compile(r"[a-z]+")

# Elements whose text is never part of an article, and those whose content is not markup.
ASIDE = {"nav", "footer", "aside", "form", "head", "button", "select", "template", "dialog", "menu", "svg", "iframe",
         "object", "canvas", "noscript"}
RAW = {"script", "style", "textarea", "title", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that do not end a block of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
ARTICLE = {"article", "main"}
TABLE = {"table", "thead", "tbody", "tfoot", "tr", "td", "th"}
# Words in a class, id or role that tell a part beside the article, and those that only say what stands around them.
BESIDE = {"ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb",
          "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies",
          "disclaimer", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
          "newsletter", "notice", "pagination", "popup", "promo", "promotion", "recommended", "related", "replies",
          "respond", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
          "widget"}
AROUND = {"has", "is", "no", "with", "without"}
# Parts that can be longer than the article and still do not wrap it.
LONG = {"ad", "ads", "adsense", "advertisement", "comment", "comments", "disqus", "replies"}
OF_LONG = {"area", "article", "block", "box", "container", "inner", "item", "items", "list", "post", "reader", "readers", "section",
           "slot", "thread", "user", "users", "wrap", "wrapper"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Start tags that end an open element whose end tag may be missing, and the elements within which they do so.
_CELLS, _ROWS = {"td", "th"}, {"tr", "td", "th"}
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": (_CELLS, {"table"}), "th": (_CELLS, {"table"}), "tr": (_ROWS, {"table"}), "body": ({"head"}, set()),
        **{t: (_ROWS | {"thead", "tbody", "tfoot"}, {"table"}) for t in ("thead", "tbody", "tfoot")},
        **{t: ({"p"}, {"td", "th", "button", "object"}) for t in (
            "address", "article", "aside", "blockquote", "details", "dialog", "div", "dl", "fieldset", "figcaption", "figure",
            "footer", "form", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul", *HEADINGS)}}


def _most(tag: str, attributes: str, in_article: bool) -> float | None:
    """The share of the page's words up to which an element is left out; None if it is not beside the article."""
    if tag in ASIDE and tag != "form":
        return 1.0
    if tag == "form" or tag == "header" and not in_article:
        return 0.5
    if tag in ARTICLE or tag in ("html", "body") or "=" not in attributes and "hidden" not in attributes:
        return None
    if HIDDEN.search(re.sub(r'"[^"]*"', lambda m: m[0].replace(" ", ""), attributes)):
        return 0.5
    if tag in HEADINGS:
        return None
    names = set()
    for attribute, *values in NAMING.findall(attributes):
        if attribute.lower() != "id" or tag != "section":       # like those of headings, ids of sections come from their titles
            names.update("".join(values).lower().split())
    parts = [p for name in names if not (p := set(PART.findall(name))) & AROUND]
    if not any(p & BESIDE for p in parts):
        return None
    return 0.9 if any(p & LONG and p <= LONG | OF_LONG for p in parts) else 0.5


def _parts(page: str) -> list[tuple[str, bool, str]]:
    """Tags with whether they end an element and their attributes, and pieces of decoded text, which have no tag."""
    parts, at = [], 0
    for m in MARKUP.finditer(page):
        if m.start() < at:
            continue
        if m.start() > at:
            parts.append(("", False, html.unescape(page[at:m.start()])))
        at = m.end()
        if m["cdata"] is not None:
            parts.append(("", False, m["cdata"]))
        if not m["tag"]:
            continue
        tag, end = m["tag"].lower(), bool(m["end"])
        if not end and tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
            continue
        parts.append((tag, end, m["attributes"]))
    if at < len(page):
        rest = page[at:]
        cut = re.search(r"<[a-zA-Z/!][^<]*\Z", rest)
        parts.append(("", False, html.unescape(rest[:cut.start()] if cut else rest)))
    return parts


def _left_out(parts: list[tuple[str, bool, str]]) -> dict[int, int]:
    """Where each element beside the article begins and ends. Elements without an end tag end where HTML ends them."""
    stack: list[tuple[int, str]] = []
    places = defaultdict(list)                    # of the open elements of each name in the stack; "" has all blocks
    beside: dict[int, tuple[float, int]] = {}     # the share up to which an element is left out, and the words before it
    held: dict[int, tuple[int, int]] = {}         # the end of an element, and its words
    words, asides = 0, 0

    def last(names: set[str]) -> int:
        return max((places[n][-1] for n in names if places[n]), default=-1)

    def leave(place: int, until: int) -> None:
        nonlocal asides
        begin, tag = stack[place]
        places[tag].pop()
        stack[place] = (-1, tag)
        if begin in beside:
            held[begin] = until, words - beside[begin][1]
            asides -= beside[begin][0] == 1.0

    def cut(place: int, until: int) -> None:
        while len(stack) > place:
            if stack[-1][0] >= 0:
                leave(len(stack) - 1, until)
            if stack.pop()[1] not in INLINE:
                places[""].pop()

    for k, (tag, end, value) in enumerate(parts):
        if not tag:
            words += 0 if asides else len(value.split())
        elif end:
            place = last({tag})
            if place < 0 or tag not in TABLE and place < last(_CELLS):
                continue                          # ends nothing, or something outside of this table cell
            if tag in INLINE and place < last({""}):
                leave(place, k + 1)
            else:
                leave(place, k + 1)
                cut(place, k)
        elif tag not in VOID or tag == "hr":
            if tag in ENDS:
                ended, within = ENDS[tag]
                open_places = [places[n][-1] for n in ended if places[n] and places[n][-1] > last(within)]
                if open_places:
                    cut(min(open_places), k)
            if tag in VOID:
                continue
            most = _most(tag, value, bool(places["article"] or places["main"]))
            if most is not None:
                beside[k] = most, words
                asides += most == 1.0
            places[tag].append(len(stack))
            if tag not in INLINE:
                places[""].append(len(stack))
            stack.append((k, tag))
    cut(0, len(parts))
    return {k: held[k][0] for k, (most, _) in beside.items() if held[k][1] <= most * words}


def events(page: str, whole: bool = False) -> Iterator[tuple[str, str, bool]]:
    """Tags and pieces of text in page order: kind, text, whether in marked articles.

    Kinds are ``<tag``, ``</tag``, ``word`` and ``link word``. Text comes
    decoded. Parts beside the article are left out unless ``whole`` is set.
    """
    parts = _parts(page)
    left_out = {} if whole else _left_out(parts)
    links, inside, until = 0, 0, 0
    for k, (tag, end, value) in enumerate(parts):
        if k < until:
            if tag not in ARTICLE or end:
                continue
            until = k                             # an article is never left out
        if k in left_out:
            until = left_out[k]
            continue
        if not tag:
            yield ("link word" if links else "word"), value, inside > 0
            continue
        if tag == "a":
            links = 0 if end else 1
        inside = max(0, inside + (-1 if end else 1)) if tag in ARTICLE else inside
        yield ("</" if end else "<") + tag, "", inside > 0 or tag in ARTICLE


def article(page: str, weights: dict[str, float]) -> str:
    """The text of the stretch with the largest sum of weights, one line for each block."""
    unknown = weights.get("", -1.0)
    best, total, begin, stretch = 0.0, 0.0, 0, (0, 0)
    kept = list(events(page))
    for k, (kind, text, _) in enumerate(kept):
        if total <= 0:
            total, begin = 0.0, k
        total += weights.get(kind, unknown) * (len(text.split()) if kind[0] != "<" else 1)
        if total > best:
            best, stretch = total, (begin, k + 1)
    blocks, block = [], []
    for kind, text, _ in [*kept[slice(*stretch)], ("<p", "", False)]:
        if kind[0] != "<":
            block.append(text)
        elif kind.strip("</") not in INLINE:
            blocks.append(" ".join("".join(block).split()))
            block = []
        elif kind == "<br":
            block.append(" ")
    return "\n".join(b for b in blocks if b)


def region_weights(pages: DataFrame) -> dict[str, float]:
    """Log odds of every kind of tag and word to stand in an article, over all pages that mark theirs.

    The counts of all pages are summed by kind; kinds are few, as only names of
    up to 20 letters that occur on at least a thousandth of the pages keep a
    weight of their own.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inside, outside, seen = Counter(), Counter(), Counter()
            for page in batch["html"].to_pylist():
                found = list(events(page or "", whole=True))
                if not any(x[2] for x in found):
                    continue
                seen.update({kind for kind, _, _ in found})
                for kind, text, marked in found:
                    (inside if marked else outside)[kind] += len(text.split()) if kind[0] != "<" else 1
            kinds = [k for k in seen if len(k) <= 22]
            yield pa.record_batch([pa.array(kinds, pa.string()), *[pa.array([c[k] for k in kinds], pa.int64()) for c in (seen, inside, outside)]],
                                  ["kind", "pages", "inside", "outside"])

    counts = pages.select("html").mapInArrow(count, "kind string, pages bigint, inside bigint, outside bigint").groupBy("kind").agg(
        *[F.sum(c).alias(c) for c in ("pages", "inside", "outside")])
    counts = stored(counts, "tag-kinds")
    most = counts.agg(F.max("pages").alias("pages")).first().pages
    if not most:
        return {"word": 1.0, "link word": -1.0, "": -1.0}
    known = counts.where(F.col("pages") * 1000 >= most).collect()
    n_in, n_out = (sum(r[c] for r in known) + 1 for c in ("inside", "outside"))
    weights = {r.kind: math.log((r.inside + 0.5) / n_in) - math.log((r.outside + 0.5) / n_out) for r in known}
    # Words stay positive and tags negative, within bounds that let an article hold a list or a link.
    weights = {kind: max(w, -1.0) if kind[0] != "<" else min(max(w, -2.0), 0.0) for kind, w in weights.items()}
    return weights | {"word": max(weights.get("word", 1.0), 0.5), "": -1.0}


def extract_articles(pages: DataFrame) -> DataFrame:
    """The article of each page as ``page_id, url, text``; other columns are ignored.

    Character references are decoded, white space inside a block becomes one
    space, and blocks stand on lines of their own. A page that is null, empty
    or without words gives an empty text; cut-off pages are read as far as they
    go. Repeated rows are each extracted.
    """
    weights = region_weights(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = pa.array([article(p or "", weights) for p in part["html"].to_pylist()], pa.string())
                yield pa.record_batch([part["page_id"], part["url"], texts], ["page_id", "url", "text"])

    kept = pages.select("page_id", "url", "html")
    types = dict(kept.dtypes)
    return kept.mapInArrow(extract, f"page_id {types['page_id']}, url {types['url']}, text string")
