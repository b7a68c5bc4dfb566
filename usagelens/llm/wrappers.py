"""Main text of web pages, by templates inferred per host.

Pages of one host are filled in from the same template.  A page is read as a tree of
its block elements, and the trees of a host are aligned one after the other into one
expression without alternatives: children that match are merged, those missing on
some pages become optional, runs of alike siblings become one repeated part, and text
that differs becomes a slot.  Such a wrapper grows with the template, not with the
number of pages, and two wrappers merge like two pages, so partial ones are inferred
where the pages are read.

The wrapper says where a host puts its articles and which texts stand on every page.
Each page is then read again and its main text taken from the slots.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.session import stage

#: Elements whose content is never shown, read up to their end tag.
_HIDDEN = ("script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object", "select", "option")
#: Elements that start and end a block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul button head".split()
)
_EMPTY = frozenset("hr br img input link meta area base col embed source track wbr".split())
#: A start tag of these ends an open element of the listed kinds, as its end tag may be left out.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "body": {"head"},
}
#: Elements that never belong to an article's text.
_ASIDE = frozenset("nav header footer aside form button menu dialog head fieldset".split())
#: Words of a class, id or role that mark the same.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header masthead menu nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "promotion related reply replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE = frozenset(["article", "main"])
#: Elements that hold the article, whatever their names say.
_FRAMES = _ARTICLE | {"html", "body"}
#: Words that turn a name into a statement about the element: `no-sidebar` is no sidebar.
_STATES = frozenset("no not has have is with without enabled disabled hide hidden show shown open closed active".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>|<(?P<hidden>" + "|".join(_HIDDEN) + r")\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_DIGITS = re.compile(r"\d+")
_WORD = re.compile(r"[a-z]+")


def _names(rest: str) -> list[str]:
    return [name for found in _NAMES.findall(rest) for value in found for name in value.lower().split()] if "=" in rest else []


def _is_aside(names: list[str]) -> bool:
    for name in names:
        parts = _WORD.findall(name)
        if not _ASIDE_NAMES.isdisjoint(parts) and _STATES.isdisjoint(parts):
            return True
    return False


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """The blocks of `page` in order: the labels of the open elements, and the block's text.

    A label is an element with the names of its class, id and role, digits left out,
    and starts with `-` if by its kind or names it is no part of an article.  The header of
    an article belongs to it.  Adverts and the like inside a line are left out.  White
    space in a block becomes one space; blocks without text are left out, but each
    element that opens is told with an empty text.
    """
    path: list[str] = []
    tags: list[str] = []
    text: list[str] = []
    at = 0
    # An inline element that is left out: its tag, how many of its kind are open, and where its text begins.
    muted, depth, kept = "", 0, 0

    def flush() -> Iterator[tuple[tuple[str, ...], str]]:
        if joined := " ".join(html.unescape("".join(text)).split()):
            yield tuple(path), joined
        text.clear()

    for found in _MARKUP.finditer(page):
        text.append(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        if tag not in _BLOCKS:
            if muted == tag and tag:
                depth += -1 if found["close"] else 1
                if not depth:
                    del text[kept:]
                    muted = ""
            elif tag and not muted and not found["close"] and tag not in _EMPTY and _is_aside(_names(found["rest"])):
                muted, depth, kept = tag, 1, len(text)
            continue
        muted = ""  # an inline element without an end is not trusted beyond its block
        yield from flush()
        if found["close"]:
            if tag in tags:
                last = len(tags) - 1 - tags[::-1].index(tag)
                del tags[last:], path[last:]
            continue
        while tags and (tags[-1] == "p" or tags[-1] in _ENDS.get(tag, ())):
            tags.pop()
            path.pop()
        if tag in _EMPTY:
            continue
        names = _names(found["rest"])
        own = tag == "header" and "article" in tags
        aside = tag not in _FRAMES and ((tag in _ASIDE and not own) or _is_aside(names))
        tags.append(tag)
        path.append(("-" if aside else "") + ".".join([tag, *(_DIGITS.sub("", name) for name in names)]))
        yield tuple(path), ""
    text.append(page[at:])
    yield from flush()


class Part:
    """A part of a wrapper: an element, how often it was seen, and what stands in it."""

    __slots__ = ("label", "seen", "optional", "repeated", "text", "pages", "parts")

    def __init__(
        self, label: str, seen: int = 1, optional=False, repeated=False, text: int | None = None, pages=(0, 0), parts=()
    ):
        self.label, self.seen, self.optional, self.repeated = label, seen, optional, repeated
        self.pages = tuple(pages)  # smallest and largest checksum of the pages it stands on: equal if all are copies
        self.text = text  # checksum of a text that is always the same, -1 for a slot, None without text
        self.parts: list[Part] = list(parts)

    def dump(self) -> list:
        return [self.label, self.seen, self.optional, self.repeated, self.text, self.pages, [p.dump() for p in self.parts]]

    @classmethod
    def load(cls, fields: list) -> Part:
        return cls(*fields[:6], [cls.load(p) for p in fields[6]])

    def merge(self, other: Part, siblings: bool = False) -> None:
        """Make this part match what it or `other` matches; `siblings` if both stand on one page."""
        self.seen = max(self.seen, other.seen) if siblings else self.seen + other.seen
        self.pages = min(self.pages[0], other.pages[0]), max(self.pages[1], other.pages[1])
        self.optional |= other.optional
        self.repeated |= other.repeated or siblings
        if self.text != other.text:
            self.text = other.text if self.text is None else self.text if other.text is None else -1
        self.parts = _align(self.parts, other.parts)


def _fold(parts: list[Part]) -> list[Part]:
    """`parts` with runs of alike siblings as one repeated part."""
    out: list[Part] = []
    for part in parts:
        if out and out[-1].label == part.label:
            out[-1].merge(part, siblings=True)
        else:
            out.append(part)
    return out


def _align(left: list[Part], right: list[Part]) -> list[Part]:
    """One sequence of parts for both: matches merged in order, the others optional."""
    matcher = SequenceMatcher(None, [p.label for p in left], [p.label for p in right], autojunk=False)
    out: list[Part] = []
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            for mine, other in zip(left[a:b], right[c:d]):
                mine.merge(other)
                out.append(mine)
        else:
            # Parts missing here may stand elsewhere in another order: one of each label is enough.
            for part in [*left[a:b], *right[c:d]]:
                part.optional = True
                twin = next((p for p in out if p.label == part.label), None)
                if twin is None:
                    out.append(part)
                else:
                    twin.merge(part)
    return _fold(out)


def page_tree(page: str) -> Part:
    """The page as a wrapper that matches only pages like it."""
    copy = (zlib.crc32(page.encode(errors="replace")),) * 2
    root = Part("", pages=copy)
    open_parts: list[Part] = [root]
    for path, text in blocks(page):
        del open_parts[len(path) + (1 if text else 0) :]
        if text:
            part = open_parts[-1]
            checksum = zlib.crc32(text.encode(errors="replace"))
            part.text = checksum if part.text is None else zlib.crc32(checksum.to_bytes(4, "little"), max(part.text, 0))
        else:
            part = Part(path[-1], pages=copy)
            open_parts[-1].parts.append(part)
            open_parts.append(part)

    def fold(part: Part) -> None:
        for inner in part.parts:
            fold(inner)
        part.parts = _fold(part.parts)

    fold(root)
    return root


def template_marks(wrapper: Part, least_pages: int = 5) -> dict[str, list[str]]:
    """What extraction needs of a wrapper: paths of `articles`, and of `fixed` texts outside them.

    A text is fixed if it was the same on all of at least `least_pages` pages that are not
    just copies of one.  A host
    without an article element has its articles wherever text is not fixed.
    """
    articles: list[str] = []
    fixed: list[str] = []

    def walk(part: Part, path: str) -> None:
        for inner in part.parts:
            where = f"{path}/{inner.label}"
            if inner.label.startswith("-"):
                continue
            if inner.label.split(".")[0] in _ARTICLE:
                articles.append(where)
                continue
            if inner.text not in (None, -1) and inner.seen >= least_pages and inner.pages[0] != inner.pages[1]:
                fixed.append(where)
            walk(inner, where)

    walk(wrapper, "")
    return {"articles": articles, "fixed": fixed}


def main_text(page: str, marks: dict[str, list[str]]) -> str:
    """The article of `page` by its host's template; blocks are parted by an empty line."""
    shown = []
    for path, text in blocks(page):
        if text and not any(label.startswith("-") for label in path):
            shown.append(("/" + "/".join(path) if path else "", text))
    fixed, starts = set(marks["fixed"]), tuple(marks["articles"])
    inside = [text for path, text in shown if any(path == s or path.startswith(s + "/") for s in starts)]
    # A page that the template does not fit, such as one without the optional article, is taken as it is.
    return "\n\n".join(inside or [text for path, text in shown if path not in fixed])


def host_of(url: Column) -> Column:
    """The host of `url` in lower case, empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """`host` and its `wrapper` (JSON), given `host` and `html` of all pages."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Part] = {}
        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                tree = page_tree(page.as_py())
                if host in found:
                    found[host].merge(tree)
                else:
                    found[host] = tree
            if len(found) > 10_000:
                yield pack(found)
                found = {}
        yield pack(found)

    def pack(found: dict[str, Part]) -> pa.RecordBatch:
        dumps = [json.dumps(part.dump()) for part in found.values()]
        return pa.record_batch([pa.array(list(found), pa.string()), pa.array(dumps, pa.string())], names=["host", "wrapper"])

    def merge(table: pa.Table) -> pa.Table:
        first, *others = (Part.load(json.loads(w)) for w in sorted(table.column("wrapper").to_pylist()))
        for other in others:
            first.merge(other)
        return pa.table({"host": table.column("host")[:1], "wrapper": [json.dumps(first.dump())]})

    partial = pages.select("host", "html").mapInArrow(read, "host string, wrapper string")
    # A large host has a partial wrapper in every partition; they are merged in two steps.
    spread = partial.withColumn("turn", F.pmod(F.spark_partition_id(), F.lit(64)))
    merged = spread.groupBy("host", "turn").applyInArrow(merge, "host string, wrapper string")
    return merged.groupBy("host").applyInArrow(merge, "host string, wrapper string")


def extract_articles(
    spark: SparkSession, pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """`page_id`, `url` and main `text` of every page.

    The text is the article without menus, headers, footers, sidebars, notices,
    adverts, forms and comments, with character references decoded.  It is empty for a
    null or empty page and for one without an article.  Pages without a host are taken
    as one host.  Repeated rows come back as often.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html")
    ).withColumn("host", host_of(F.col("url")))

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [json.dumps(template_marks(Part.load(json.loads(w)))) for w in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(marks, pa.string())], names=["host", "marks"])

    marks = stage(spark, infer_wrappers(rows).mapInArrow(mark, "host string, marks string"), "page_templates")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded: dict[str, dict] = {}
        for batch in batches:
            texts = []
            for page, found in zip(batch.column(2), batch.column(3).to_pylist()):
                if found not in loaded:
                    if len(loaded) > 10_000:
                        loaded.clear()
                    loaded[found] = json.loads(found)
                texts.append(main_text(page.as_py(), loaded[found]))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return (
        rows.join(marks, "host")
        .select("page_id", "url", "html", "marks")
        .mapInArrow(extract, f"page_id {dict(rows.dtypes)['page_id']}, url string, text string")
    )
