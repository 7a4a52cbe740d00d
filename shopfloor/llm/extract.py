"""The main text of web pages, by two passes of block rules.

The first pass classifies each text block by its length, its share of link text
and its share of stop words: long running text is good, link lists and long
text without stop words are bad, short blocks stay undecided.  The second pass
gives undecided blocks the label of the nearest decided neighbours.  On a page
in a language whose stop words aren't listed, length and links decide alone.

Page structure comes first: text in menus, headers, footers, sidebars, forms,
adverts, notices and comments never counts, and where a page marks its article,
only blocks inside it do: there, what the first pass leaves undecided is good
unless its neighbours say otherwise.  A class or id name such as ``has-sidebar``
doesn't exclude an element that holds the page's article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shopfloor.llm.common import map_batches, whole_text

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|object|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp "
             "small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = set("nav header footer aside form button menu dialog".split())
SELF_CLOSING = set("p li dt dd tr td th option".split())  # a new one ends an open one
ARTICLE_TAGS = {"article", "main"}
# Parts of class, id and role names that mark what isn't the article.
BOILERPLATE_NAMES = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs header masthead footer sidebar aside widget cookie cookies consent gdpr notice notification "
    "popup modal overlay newsletter subscribe subscription signup login search share sharing social related "
    "recommended comment comments disqus respond reply replies toolbar pagination pager complementary contentinfo "
    "dialog alert".split())
ARTICLE_NAMES = {"articlebody", "article", "main"}
# Frequent words of English, German, French, Spanish, Italian, Portuguese, Dutch and Russian.
STOP_WORDS = set(
    "the of and to in a is that it for on with as are was be by this from or an at not have "
    "der die das und in zu den von mit ist des dem ein eine für auf sich im nicht auch als es an "
    "le la les de des du et en un une est que qui dans pour sur par au pas plus avec ce il "
    "el los las y una por con para del se no al lo su como más "
    "di che è e il i della per non sono nel più anche gli dei alla "
    "o os as do da em um uma não com ao dos mais foi na "
    "het een van op te dat zijn niet voor met aan er ook "
    "и в не на что с по как это из к у за от для но он".split())

LONG, MEDIUM = 70, 30             # characters
LINKED = 0.5                      # share of link text from which a block is bad
STOP_LOW, STOP_HIGH = 0.12, 0.25  # shares of stop words
GOOD, BAD, SHORT, NEAR_GOOD = "good", "bad", "short", "near good"


@dataclass
class Block:
    text: str
    linked: int       # characters of link text
    in_article: bool
    excluded: bool    # inside boilerplate
    named: tuple[int, ...]   # elements around it that only their names mark as boilerplate
    within: tuple[int, ...]  # article and main elements around it


def _words_of(attributes: str) -> set[str]:
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
    return {w.lower() for w in re.split(r"[^A-Za-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names)) if w}


def _role(name: str, attributes: str) -> str:
    """What an element says about the text in it: excluded, named (like boilerplate), article or nothing."""
    if name in BOILERPLATE_TAGS or (attributes and HIDDEN.search(attributes)):
        return "excluded"
    words = _words_of(attributes) if "=" in attributes and name not in ("body", "html", *ARTICLE_TAGS) else set()
    if words & BOILERPLATE_NAMES:
        return "named"
    return "article" if name in ARTICLE_TAGS or words & ARTICLE_NAMES else ""


def _article_wrappers(blocks: list[Block], elements: list[tuple[str, tuple[int, ...]]]) -> set[int]:
    """Elements that are named like boilerplate, but hold the page's article or main element.

    The main element always counts.  Comments and teasers can be article elements
    too, so an article counts only if it is longer than all text found without it,
    and none is outside such elements.
    """
    wrappers: set[int] = set()
    for kind in ("main", "article"):
        sizes = Counter()
        for b in blocks:
            if not b.excluded:
                sizes.update({e: len(b.text) for e in b.within if elements[e] == (kind, b.named)})
        if sizes:
            best = min(sizes, key=lambda e: (len(set(elements[e][1]) - wrappers), -sizes[e]))
            seen = [b for b in blocks if not b.excluded and wrappers.issuperset(b.named)]
            found = sum(len(b.text) for b in [b for b in seen if b.in_article] or seen)
            if kind == "main" or sizes[best] > found:
                wrappers.update(elements[best][1])
    return wrappers


def split_blocks(page: str) -> list[Block]:
    """The page's text blocks in order; inline elements don't end a block."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    elements: list[tuple[str, tuple[int, ...]]] = []  # article and main ones, with the named ones around them
    named: tuple[int, ...] = ()
    within: tuple[int, ...] = ()
    linked = links = excluded = article = at = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            parts.append(text)
            linked += len(text) if links else 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, min(linked, len(text)), article > 0, excluded > 0, named, within))
        parts.clear()
        linked = 0

    for tag in MARKUP.finditer(page):
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if tag["close"] else 1
        if name == "br":
            parts.append(" ")
        role = "" if tag["close"] or name in VOID else _role(name, tag["attributes"])
        is_open = any(n == name for n, _ in stack)
        if name in INLINE and not role and not is_open:
            continue
        end_block()
        if is_open and (tag["close"] or (name in SELF_CLOSING and stack[-1][0] == name)):
            opened = None
            while opened != name:
                opened, ended = stack.pop()
                excluded -= ended == "excluded"
                article -= ended == "article"
                named = named[:-1] if ended == "named" else named
                within = within[:-1] if opened in ARTICLE_TAGS and ended == "article" else within
        if not tag["close"] and name not in VOID and not tag["attributes"].endswith("/"):
            stack.append((name, role))
            excluded += role == "excluded"
            article += role == "article"
            if role == "named":
                named += (at,)
            elif role == "article" and name in ARTICLE_TAGS:
                within += (len(elements),)
                elements.append((name, named))
    add(page[at:])
    end_block()
    wrappers = _article_wrappers(blocks, elements) if any(around for _, around in elements) else set()
    for block in blocks:
        block.excluded |= not wrappers.issuperset(block.named)
    return blocks


def stop_share(text: str) -> float:
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / max(1, len(words))


def knows_language(blocks: list[Block]) -> bool:
    """Whether the list above has the stop words of the page's running text.

    If not, their share says nothing about a block.
    """
    running = [b.text for b in blocks if len(b.text) >= MEDIUM and b.linked <= LINKED * len(b.text)]
    return not running or stop_share(" ".join(running)) >= STOP_LOW


def linked_lists(blocks: list[Block]) -> list[bool]:
    """Which blocks are mostly links and next to another such block; a title that is a link stands alone."""
    dense = [False, *(b.linked > LINKED * len(b.text) for b in blocks), False]
    return [here and (left or right) for left, here, right in zip(dense, dense[1:], dense[2:])]


def classify(block: Block, known: bool = True, listed: bool = False) -> str:
    """First pass: the block's own label, from its length, links and, in a ``known`` language, stop words."""
    if block.excluded:
        return BAD
    if not block.in_article and "\N{COPYRIGHT SIGN}" in block.text:
        return BAD
    if block.linked > LINKED * len(block.text):
        return SHORT if block.in_article and not listed else BAD
    if len(block.text) < MEDIUM:
        return SHORT
    stops = stop_share(block.text) if known else 1.0
    if stops >= STOP_HIGH:
        return GOOD if len(block.text) >= LONG else NEAR_GOOD
    if stops >= STOP_LOW:
        return NEAR_GOOD
    return SHORT if block.in_article or len(block.text) < LONG else BAD


def settle(labels: list[str], alone: bool = False) -> list[bool]:
    """Second pass: undecided blocks follow the nearest decided ones on either side.

    Near-good blocks need one good neighbour, if the page has good blocks at all;
    short ones need both, or the only one there is, and ``alone`` decides on them
    where nothing is decided.
    """
    before, after, last = [], [], None
    for label in labels:
        before.append(last)
        last = label if label in (GOOD, BAD) else last
    last = None
    for label in reversed(labels):
        after.append(last)
        last = label if label in (GOOD, BAD) else last
    keep = []
    for label, left, right in zip(labels, before, reversed(after)):
        sides = [s == GOOD for s in (left, right) if s]
        keep.append(label == GOOD or (label == NEAR_GOOD and (any(sides) or GOOD not in labels))
                    or (label == SHORT and (all(sides) if sides else alone)))
    return keep


def main_text(page: str) -> str:
    """The page's article: its blocks joined by line ends, empty if there is none."""
    blocks = split_blocks(page)
    article = [b for b in blocks if b.in_article and not b.excluded]
    chosen = article or [b for b in blocks if not b.excluded]
    known = knows_language(chosen)
    labels = [classify(b, known, listed) for b, listed in zip(chosen, linked_lists(chosen))]
    keep = settle(labels, alone=bool(article))
    return "\n".join(b.text for b, kept in zip(chosen, keep) if kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A missing or empty page has an empty text.  Repeated rows come out
    repeated, extra columns are ignored.
    """
    kinds = dict(pages.dtypes)

    def make():
        def run(batch):
            texts = [main_text(p.as_py()) for p in batch.column(2)]
            return [batch.column(0), batch.column(1), texts, [len(t) for t in texts]]
        return run

    return map_batches(pages.select("page_id", "url", whole_text("html")),
                       f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint", make)
