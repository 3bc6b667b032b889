"""Main text of web pages by consensus of their host.

Pages of one host share a template.  Each page scores its containers by the
plain text of the blocks they hold and votes for the best one, named by its
path of tags and classes with numbers generalised.  Spark sums the votes per
host, which may use several templates, and every page is then extracted from
the one of its host's containers that holds most of its own text.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
HIDDEN = "script style noscript template textarea title svg iframe select button object canvas"
#: Elements around the article, and class, id or role words that mark them.
AROUND = set("nav header footer aside form menu dialog".split())
AROUND_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice popup"
    " promo promotion related respond search share sharing sidebar social sponsor sponsored subscribe"
    " subscription toolbar widget complementary contentinfo".split()
)
#: Those of them that are also plain words of a topic, as in ``market-share``.  They
#: count only where the whole class name is made of such words and of ``PART_WORDS``.
TOPIC_WORDS = set("ad ads banner comment comments menu notice promotion related respond search share sharing social".split())
PART_WORDS = set(
    "area articles bar block body box button buttons container content form grid icons inner item items legal"
    " links list main module outer panel posts section site slot thread top tools unit wrap wrapper".split()
)
#: Those of them that also name the layout of a whole page, as in ``header-fixed-layout``.
LAYOUT_WORDS = set("banner footer header masthead menu nav navbar navigation sidebar toolbar widget".split())
#: Elements that start and end a block of text.
BLOCKS = set(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th"
    " caption blockquote pre figure figcaption address details summary fieldset center hr".split()
) | AROUND
VOID = {"hr"}
#: Opening one of these ends an open one of its group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
WHOLE_PAGE = {"page", "html", "body"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: What an opened block can't close beyond.
SCOPES = {"table", "ul", "ol", "dl", "div", "article", "section", "main", "body", "td", "th", "blockquote"} | AROUND

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>"
    rf"|<({HIDDEN.replace(' ', '|')})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z][^<>]*>?|<[!?][^>]*>",
    re.I | re.S,
)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: A container wins on its host with at least one vote in so many.
VOTES_PER_WINNER = 20
_HOLDS = re.compile(r"(?:has|with|without|no)[-_]")
_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def _step(tag: str, attributes: str) -> tuple[str, set[str]]:
    """A path step such as ``div.post-#``, and the words by which the element names itself as around the article."""
    if not attributes:
        return tag, set()
    found = {name.lower(): a or b or c for name, a, b, c in _NAMED.findall(attributes)}
    classes = found.get("class", "").lower().split()
    # A name such as has-sidebar says what the element holds, not what it is.
    names = [name for name in " ".join(found.values()).lower().split() if not _HOLDS.match(name)]
    step = ".".join([tag, *(re.sub(r"[\d/]+", "#", c) for c in classes[:2])])
    words: set[str] = set()
    for name in names:
        parts = {part.rstrip("0123456789") for part in re.split(r"[_-]+", name)} - {""}
        meant = parts & AROUND_WORDS
        if meant - TOPIC_WORDS or parts <= AROUND_WORDS | PART_WORDS:
            words |= meant
    return step, words


class Block(NamedTuple):
    """Text of a page with the path of its container."""

    path: str
    text: str
    #: Characters in links.
    links: int
    #: 1 to 6 for a heading, else 7.
    rank: int

    @property
    def plain(self) -> float:
        return max(len(self.text) - 2.0 * self.links, 0.0)


class _Nest:
    """Elements of one kind with the plain text in each, by number; 0 stands for the page."""

    def __init__(self) -> None:
        self.parent, self.own = [0], [0.0]

    def add(self, parent: int) -> int:
        self.parent.append(parent)
        self.own.append(0.0)
        return len(self.own) - 1

    def totals(self) -> list[float]:
        """Plain text of each element, that of the elements within included."""
        held = self.own.copy()
        for i in range(len(held) - 1, 0, -1):
            held[self.parent[i]] += held[i]
        return held


def _wrappers(marked: _Nest, layout: list[bool], articles: _Nest, places: list[int]) -> list[bool]:
    """Which marked elements are wrappers of the article, whose text stays.

    Those are the ones around the page's largest article element, and layouts
    that hold most of its plain text.  ``places`` has the marked element that
    each article element is in.
    """
    held, sizes = marked.totals(), articles.totals()
    around = set()
    if len(sizes) > 1:
        largest = max(range(1, len(sizes)), key=lambda i: (sizes[i], i))
        if sizes[largest] > 0 and sizes[largest] >= marked.own[0]:
            place = places[largest]
            while place:
                around.add(place)
                place = marked.parent[place]
    stays, outside = [True], marked.own[0]
    for i in range(1, len(held)):
        most = layout[i] and 2 * held[i] > held[0] and held[i] > 4 * outside
        stays.append(stays[marked.parent[i]] and (i in around or most))
        outside += marked.own[i] * stays[i]
    return stays


def text_blocks(page: str) -> list[Block]:
    """Blocks of visible text outside menus and the like."""
    blocks: list[Block] = []
    #: The innermost marked element of each block.
    owners: list[int] = []
    marked, layout = _Nest(), [False]
    articles, places = _Nest(), [0]
    #: Open block elements: tag, path up to it, innermost marked element and article element.
    stack: list[tuple[str, str, int, int]] = [("", "page", 0, 0)]
    held: list[str] = []
    links, in_link, place, outside = 0, False, 0, 0

    def flush() -> None:
        nonlocal links
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            if text:
                owner = stack[-2] if stack[-1][0] in ("p", "li") or stack[-1][0] in HEADINGS else stack[-1]
                rank = int(stack[-1][0][1]) if stack[-1][0] in HEADINGS else 7
                blocks.append(Block(owner[1], text, links, rank))
                owners.append(stack[-1][2])
                marked.own[stack[-1][2]] += blocks[-1].plain
                articles.own[stack[-1][3]] += blocks[-1].plain
            held.clear()
        links = 0

    for mark in _MARKUP.finditer(page):
        start = mark.start()
        if start > place and not outside:
            held.append(page[place:start])
            links += (start - place) * in_link
        place = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag not in BLOCKS:
            if tag == "br":
                held.append(" ")
            elif tag == "a":
                in_link = not mark[2]
            elif not mark[2] and mark[4] and not mark[4].endswith("/") and not outside and _step(tag, mark[4])[1]:
                outside, outer = 1, tag
                continue
            if outside and tag == outer:
                outside += -1 if mark[2] else 1
            continue
        flush()
        outside, in_link = 0, False
        if mark[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in VOID:
            ends = CLOSES.get(tag, {"p"})
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in ends:
                    del stack[depth:]
                elif stack[depth][0] in SCOPES:
                    break
            step, words = _step(tag, mark[4])
            _, path, owner, article = stack[-1]
            if tag in ("article", "main"):
                if not words:
                    article = articles.add(article)
                    places.append(owner)
            elif tag in AROUND or words and tag not in HEADINGS | {"html", "body"}:
                owner = marked.add(owner)
                layout.append(tag == "form" or tag not in AROUND and words <= LAYOUT_WORDS)
            stack.append((tag, f"{path}/{step}", owner, article))
    if place < len(page) and not outside:
        held.append(page[place:])
    flush()
    stays = _wrappers(marked, layout, articles, places)
    return [block for block, owner in zip(blocks, owners) if stays[owner]]


def _within(path: str, container: str) -> bool:
    return path == container or path.startswith(container + "/")


def _tag(container: str) -> str:
    return container.rpartition("/")[2].partition(".")[0]


def _scores(blocks: list[Block]) -> dict[str, float]:
    """Plain text of each container; those above it get a half, a quarter and so on."""
    scores: dict[str, float] = {}
    for block in blocks:
        path, weight = block.path, block.plain
        while path:
            scores[path] = scores.get(path, 0.0) + weight
            path, weight = path.rpartition("/")[0], weight / 2
    return scores


def _widened(blocks: list[Block], container: str) -> str:
    """The article element around a container, or else the outermost one that
    only adds headings or passages to it, however short, and no lists of links."""
    outer = container
    while outer:
        if _tag(outer) == "article":
            return outer
        outer = outer.rpartition("/")[0]
    outer = container.rpartition("/")[0]
    while outer and _tag(outer) not in WHOLE_PAGE:
        added = [b for b in blocks if _within(b.path, outer) and not _within(b.path, container)]
        if 2 * sum(b.links for b in added) > sum(len(b.text) for b in added):
            break
        container, outer = outer, outer.rpartition("/")[0]
    return container


def best_container(blocks: list[Block]) -> str | None:
    """The container with most plain text of its own, widened to the whole article."""
    scores = _scores(blocks)
    return _widened(blocks, min(scores, key=lambda path: (-scores[path], path))) if scores else None


def main_text(blocks: list[Block], agreed: list[str], own: str | None) -> str:
    """Text under that container of the host which suits the page best, or under
    the page's own best one where none of them overlaps it and holds half as much."""
    if own is None:
        return ""
    if own not in agreed:
        held = {path: sum(b.plain for b in blocks if _within(b.path, path)) for path in (own, *agreed)}
        fitting = [
            path for path in agreed
            if (_within(path, own) or _within(own, path)) and held[path] > 0 and 2 * held[path] >= held[own]
        ]
        if fitting:
            scores = _scores(blocks)
            own = min(fitting, key=lambda path: (-scores[path], path))
    return "\n".join(b.text for b in blocks if _within(b.path, own))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best = [best_container(text_blocks(page.as_py() or "")) for page in batch.column("html")]
        best = [path if path and _tag(path) not in WHOLE_PAGE else None for path in best]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(best, pa.string())], names=["host", "path"])


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks packed tightly, so that pages cost little on their way to their host's vote."""
    for batch in batches:
        packed, best = [], []
        for page in batch.column("html"):
            blocks = text_blocks(page.as_py() or "")
            best.append(best_container(blocks))
            packed.append(zlib.compress(json.dumps(blocks, ensure_ascii=False).encode("utf-8", "surrogatepass"), 3))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), batch.column("host"), pa.array(best, pa.string()), pa.array(packed, pa.binary())],
            names=["page_id", "url", "host", "own", "blocks"],
        )


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            main_text([Block(*b) for b in json.loads(zlib.decompress(blocks))], agreed or [], own)
            for blocks, agreed, own in zip(*(batch.column(c).to_pylist() for c in ("blocks", "agreed", "own")))
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` (blocks in page order, one per line;
    empty if there is none) and ``n_chars``.  A null page counts as empty.
    Pages without a readable url have no host to vote with and stand alone.
    """
    source = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        "html",
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST, 1)).alias("host"),
    )
    agreed = (
        source.where("host <> ''")
        .select("host", "html")
        .mapInArrow(_votes, "host string, path string")
        .where("path is not null")
        .groupBy("host", "path")
        .count()
        .withColumn("votes", F.sum("count").over(Window.partitionBy("host")))
        .where(F.col("count") * VOTES_PER_WINNER >= F.col("votes"))
        .groupBy("host")
        .agg(F.collect_list("path").alias("agreed"))
    )
    parsed = source.mapInArrow(_parsed, "page_id long, url string, host string, own string, blocks binary")
    return (
        parsed.join(agreed, "host", "left")
        .select("page_id", "url", "own", "blocks", "agreed")
        .mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")
    )
