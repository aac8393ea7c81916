"""Main text of web pages by scoring the document tree.

Every paragraph passes points, for being one, for its length and for its commas, to its container
and half of them to the container around it. A container's points are discounted by the share of
its text that lies in links. The article element around the best container is kept whole. Without
one, the best container is kept, with what stands beside it or beside the elements around it, unless
that is mostly links or a mere line. The text blocks are returned in page order.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose content is never text of the article.
DROPPED = frozenset(
    "script style noscript template head title nav header footer aside form button select option textarea input label "
    "iframe object embed svg canvas audio video map dialog menu".split())
#: Elements that are part of an article however short they are.
CONTENT = frozenset("section p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure details".split())
#: Points that any other element beside the best container needs: those of a paragraph of 100 characters with a comma.
LEAST_POINTS = 3.0
#: Elements with a larger share of their text in links are lists of links.
MOST_LINKED = 0.25
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption address details summary fieldset center hr".split()) | DROPPED - {"label", "button", "input", "svg", "select"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An element of the first kind ends an open element of the second kind.
ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
#: Elements that keep their content whatever their class says.
KEPT = frozenset("html body main article".split())
#: Words that mark what surrounds an article, where a class, id or role is made of them and of layout words alone:
#: "related-posts" is such a mark, "related-work" a topic.
AROUND = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner sidebar widget menu nav navbar navigation breadcrumb "
    "breadcrumbs header masthead footer comment comments commentlist disqus replies respond share sharing social related recommended newsletter subscribe "
    "signup cookie cookies consent gdpr notice alert popup modal overlay paywall search pagination pager contentinfo complementary hidden".split())
#: Those of them that mark readers' texts, which may be longer than the article.
DISCUSSION = frozenset("comment comments commentlist disqus replies respond".split())
LAYOUT = frozenset(
    "a an and area article articles aside bar block blog body bottom box btn button buttons card cards center col column container content div element "
    "entry fixed foot footer form global group head holder icon icons img inner inline item items js large left link links list local main mobile "
    "module more outer page panel placeholder post posts primary right row secondary section site slot small sticky story stories text the thread title "
    "top unit user view wrap wrapper".split())
#: Forms such as has-sidebar mark a layout.
MENTIONED = re.compile(r"(?:has|no|with|without)[_-]\S+", re.I)
MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*(?:>|$)|"
    r"<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.S | re.I)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""\s(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)


def marked(marks: str, words: frozenset[str]) -> bool:
    """Whether a class, id or role in ``marks`` speaks of ``words``, beside layout only."""
    for mark in MENTIONED.sub("", marks).lower().split():
        parts = [part for part in re.split(r"[_\W\d]+", mark) if part]
        if not words.isdisjoint(parts) and all(part in AROUND or part in LAYOUT or len(part) < 2 for part in parts):
            return True
    return False


class Node:
    """An element, with the positions of the text blocks inside it."""

    __slots__ = ("tag", "parent", "dropped", "first", "last", "points", "at", "discussion")

    def __init__(self, tag: str, parent: Node | None, dropped: bool, first: int, at: int = -1, discussion: bool = False):
        self.tag, self.parent, self.dropped, self.first, self.last = tag, parent, dropped, first, first
        self.points, self.at, self.discussion = 0.0, at, discussion

    def path(self) -> Iterator[Node]:
        """The element and all around it, from the inside."""
        node: Node | None = self
        while node:
            yield node
            node = node.parent


def main_text(page: str | None) -> str:
    """The article's blocks, one a line, white space inside them made one space; "" if none."""
    nodes, blocks = _read(page or "", _layout(page or ""))
    if not blocks:
        return ""
    size, links, worth = [0], [0], [0.0]
    for text, owner, linked in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        container = owner.parent if owner.parent and (owner.tag == "p" or owner.tag in HEADINGS) else owner
        container.points += points
        if container.parent:
            container.parent.points += points / 2
        size.append(size[-1] + len(text))
        links.append(links[-1] + linked)
        worth.append(worth[-1] + points)

    def linked_share(node: Node) -> float:
        length = size[node.last] - size[node.first]
        return (links[node.last] - links[node.first]) / length if length else 1.0

    best = max(nodes, key=lambda n: n.points * (1 - linked_share(n)))
    path = list(best.path())
    article = next((n for n in reversed(path) if n.tag == "article"), None)
    chosen = article or best
    around = {chosen.parent} if article else set(path[1:])
    beside = [n for n in nodes if n.parent in around and n not in path and (
        n.tag in HEADINGS or linked_share(n) < MOST_LINKED and (n.tag in CONTENT or worth[n.last] - worth[n.first] >= LEAST_POINTS))]
    kept = {i for node in [chosen, *beside] for i in range(node.first, node.last)}
    # Text that stands beside the container without an element of its own.
    kept |= {i for i, (text, owner, linked) in enumerate(blocks)
             if owner in around and owner.tag not in ("", "html", "body") and linked < MOST_LINKED * len(text)}
    return "\n".join(blocks[i][0] for i in sorted(kept))


def _layout(page: str) -> set[int]:
    """Where the elements begin that hold the longest article or, on a page without one, most of
    the text. Their classes speak of the page's layout."""
    nodes, blocks = _read(page, None)
    size = [0]
    for text, _, _ in blocks:
        size.append(size[-1] + len(text))
    articles = [n for n in nodes if n.tag in ("article", "main") and n.last > n.first and not n.discussion]
    if articles:
        return {n.at for n in max(articles, key=lambda n: size[n.last] - size[n.first]).path()}
    if not blocks:
        return set()
    middle = blocks[bisect_right(size, size[-1] // 2) - 1][1]
    return {n.at for n in middle.path() if 2 * (size[n.last] - size[n.first]) > size[-1] and not n.discussion}


def _read(page: str, layout: set[int] | None) -> tuple[list[Node], list[tuple[str, Node, int]]]:
    """The elements and the text blocks of a page: text, element it stands in, characters in links.

    Elements whose class marks them as surroundings are dropped, but not those that begin at a place
    in ``layout``, and none if it is None.
    """
    top = Node("", None, False, 0)
    nodes, blocks = [top], []
    open_ones = [top]
    pieces: list[str] = []
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                owner = next(n for n in reversed(open_ones) if n.tag in BLOCKS or n is top)
                blocks.append((text, owner, min(linked, len(text))))
            pieces.clear()
        linked = 0

    def close(place: int) -> None:
        """Close the open elements from this place on."""
        for node in open_ones[place:]:
            node.last = len(blocks)
        del open_ones[place:]

    def add(text: str) -> None:
        nonlocal linked
        if text and not open_ones[-1].dropped:
            pieces.append(text)
            if any(n.tag == "a" for n in open_ones[-3:]):
                linked += len(text.strip())

    for found in MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        ending, tag, rest = found[2], (found[3] or "").lower(), found[4]
        if not tag:
            continue
        if tag == "br":
            add(" ")
            continue
        if tag in BLOCKS:
            end_block()
        if ending:
            place = next((i for i in range(len(open_ones) - 1, 0, -1) if open_ones[i].tag == tag), 0)
            if place:
                close(place)
            continue
        ended = "p" if tag in BLOCKS else ""
        ended = f"{ended} {ENDS.get(tag, '')}".split()
        for i in range(len(open_ones) - 1, 0, -1):
            if open_ones[i].tag in ended:
                close(i)
                break
            if open_ones[i].tag in BLOCKS:
                break
        if tag in VOID:
            continue
        marks = " ".join(a or b or c for a, b, c in MARKS.findall(rest)) if "=" in rest else ""
        around = marks and layout is not None and found.start() not in layout and tag not in HEADINGS and marked(marks, AROUND)
        dropped = open_ones[-1].dropped or tag in DROPPED or tag not in KEPT and bool(around or rest and HIDDEN.search(rest))
        discussion = open_ones[-1].discussion or tag not in ("html", "body") and marked(marks, DISCUSSION)
        node = Node(tag, open_ones[-1], dropped, len(blocks), found.start(), discussion)
        open_ones.append(node)
        if not dropped and tag in BLOCKS:
            nodes.append(node)
    add(page[at:])
    end_block()
    close(0)
    return nodes, blocks


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (``page_id, url, html``).

    A null or empty page has the text "". Broken markup is read as far as it goes: a missing end
    tag ends with the element around it.
    """

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = [main_text(page.as_py()) for page in part["html"]]
            yield pa.RecordBatch.from_arrays(
                [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(read, "page_id bigint, url string, text string, n_chars bigint")
