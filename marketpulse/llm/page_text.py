"""One page of HTML as text blocks in nested containers.

``read_page`` walks the mark-up once and gives every text block with the containers that hold it.
What never belongs to an article (menus, page headers and footers, side columns, notices, adverts,
forms, scripts, styles, reader comments) is left out by element name, role, or the words in its
class and id.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import xxhash

# A tag; quoted values may hold ">".  Where quotes are broken, the tag ends at the next ">".
TAG = re.compile(r"<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.I)
PLAIN_TAG = re.compile(r"<(/?)([a-z][^\s/>]*+)([^>]*+)>", re.I)
BROKEN_QUOTES = 50
# Elements whose content is no mark-up, up to their own closing tag; none of it is article text.
RAW = {n: re.compile(f"</{n}[^>]*+>?", re.I) for n in "iframe noscript script style template textarea title".split()}
ATTRIBUTE = re.compile(r"([a-z-]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++)))?", re.I)
WORD = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end the text block before them and hold blocks of their own.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table
    tbody tfoot thead tr ul""".split())
CONTAINERS = frozenset("article body div main section table tbody td tr center".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# An opening tag of the key closes open ones of its values, as HTML allows these end tags to be left out.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
        "option": ("option",)}
NOT_ARTICLE = frozenset("""nav footer aside form button select dialog menu search svg math object audio video canvas map
    datalist""".split())
ROLES = frozenset("navigation banner complementary contentinfo search alert alertdialog dialog menu menubar toolbar form".split())
# Words in a class or id that mark an element as page furniture.
FURNITURE = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies disqus disclaimer footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice notices notification outbrain overlay pager pagination paywall popup promo promotion recommended related replies
    respond responses share sharing sidebar signup social sponsor sponsored subscribe subscription taboola toolbar widget
    widgets""".split())
# "no-sidebar" and "with-sidebar" describe the element around the article.
DESCRIBES = frozenset("no with without has have hide show".split())
ARTICLE = frozenset("article content entry main post story text".split())


@dataclass(slots=True)
class Element:
    name: str
    path: int
    dropped: bool
    heading_only: bool
    likely: bool
    parent: "Element | None"
    holder: "Element | None" = None
    good: int = 0
    rest: int = 0


@dataclass(slots=True)
class Page:
    """``blocks`` holds (text, container) in page order; ``containers`` every container that holds text."""

    blocks: list = field(default_factory=list)
    containers: list = field(default_factory=list)


def _furniture(words: list[str]) -> bool:
    return any(w in FURNITURE and (i == 0 or words[i - 1] not in DESCRIBES) for i, w in enumerate(words))


def _open(name: str, attributes: str, parent: Element) -> Element:
    found = {}
    if attributes:
        for key, *values in ATTRIBUTE.findall(attributes):
            found.setdefault(key.lower(), "".join(values).lower())
    classes = WORD.findall(found.get("class", ""))
    words = classes + WORD.findall(found.get("id", ""))
    whole = name in ("body", "main", "article", "html")
    dropped = parent.dropped or name in NOT_ARTICLE or (not whole and (
        _furniture(words) or found.get("role") in ROLES or "hidden" in found or found.get("aria-hidden") == "true"
        or "display:none" in found.get("style", "").replace(" ", "")))
    path = parent.path
    if name in CONTAINERS:
        path = xxhash.xxh64_intdigest(" ".join([name, *sorted(set(classes))]), seed=path) >> 1
    likely = name in ("article", "main") or found.get("itemprop") == "articlebody" or any(w in ARTICLE for w in words)
    element = Element(name, path, dropped, parent.heading_only or name == "header", likely, parent)
    element.holder = element if name in CONTAINERS else parent.holder
    return element


def tokens(text: str) -> Iterator[tuple[str | None, bool, str, str]]:
    """``(text, closing, tag name, attributes)`` in order, in time that follows the length of the page."""
    at, end, broken, last = 0, len(text), 0, text.rfind(">")
    while at < end:
        start = text.find("<", at)
        if start < 0 or start > last:
            yield text[at:], False, "", ""
            return
        if start > at:
            yield text[at:start], False, "", ""
        following = text[start + 1]
        if following in "!?":
            stop = text.find("-->", start + 4) + 2 if text.startswith("<!--", start) else text.find(">", start)
            if stop < start:
                return
            at = stop + 1
            continue
        tag = None if broken > BROKEN_QUOTES else TAG.match(text, start)
        if tag is None:
            tag = PLAIN_TAG.match(text, start)
            broken += tag is not None
        if tag is None:
            yield "<", False, "", ""
            at = start + 1
            continue
        at, name = tag.end(), tag[2].lower()
        if name in RAW and not tag[1]:
            close = RAW[name].search(text, at)
            if close is None:
                return
            at = close.end()
            continue
        yield None, bool(tag[1]), name, tag[3]


def read_page(text: str | None) -> Page:
    """The blocks and containers of a page; missing, broken and unclosed tags are taken as browsers take them."""
    page, root = Page(), Element("html", 0, False, False, False, None)
    root.holder = root
    stack, open_names = [root], {}
    pieces, link, linked = [], 0, 0

    def flush():
        nonlocal pieces, linked
        if pieces:
            block = " ".join(html.unescape("".join(pieces)).split())
            holder = stack[-1].holder
            if block:
                page.blocks.append((block, holder))
                size = len(block)
                if size >= 25 and 2 * linked < size:
                    holder.good += size
                else:
                    holder.rest += size
            pieces = []
        linked = 0

    def close(name):
        """Close the innermost open ``name`` and all that is open in it."""
        nonlocal link
        while True:
            top = stack.pop()
            open_names[top.name] -= 1
            link -= top.name == "a"
            if top.name in CONTAINERS and (top.good or top.rest):
                page.containers.append(top)
                top.parent.holder.good += top.good
                top.parent.holder.rest += top.rest
            if top.name == name:
                return

    for part, closing, name, attributes in tokens(text or ""):
        if part is not None:
            top = stack[-1]
            if not top.dropped and not (top.heading_only and not any(open_names.get(h) for h in HEADINGS)):
                pieces.append(part)
                linked += len(part) if link else 0
            continue
        if name in BLOCKS:
            flush()
        elif name in ("br", "td", "th"):
            pieces.append(" ")
        if closing:
            if open_names.get(name):
                close(name)
            continue
        if name in VOID or name in ("html",):
            continue
        if name in BLOCKS and open_names.get("p") and name not in ("html", "body"):
            close("p")
        for other in ENDS.get(name, ()):
            if stack[-1].name == other:
                close(other)
        stack.append(_open(name, attributes, stack[-1]))
        open_names[name] = open_names.get(name, 0) + 1
        link += name == "a"
    flush()
    while len(stack) > 1:
        close(stack[-1].name)
    page.containers.append(root)
    return page


def score(element: Element) -> float:
    """How well a container covers an article: its prose, less what else it holds."""
    return element.good * (1.5 if element.likely else 1.0) + 0.5 * element.rest * (1 if element.likely else -4)


def best_container(page: Page) -> Element:
    """The container with the highest score; of equal ones the innermost."""
    return max(page.containers, key=score)


def text_under(page: Page, path: int) -> str:
    """The blocks in containers of ``path``, one per line, in page order."""
    known: dict[int, bool] = {}

    def inside(element):
        chain = []
        while element is not None and id(element) not in known:
            chain.append(element)
            if element.name in CONTAINERS and element.path == path or (element.parent is None and path == 0):
                known[id(element)] = True
                break
            element = element.parent
        found = known[id(element)] if element is not None else False
        for e in chain:
            known[id(e)] = found
        return found

    return "\n".join(block for block, holder in page.blocks if inside(holder))
