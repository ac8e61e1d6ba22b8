"""HTML pages as sequences of text blocks with their tag paths."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable, Collection
from typing import NamedTuple

# Elements that do not end a block of text.
INLINE = frozenset("""
a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small
span strike strong sub sup time tt u var wbr
""".split())
# Elements whose content is no text of the page.
HIDDEN = frozenset("script style noscript template title svg iframe textarea select object".split())
VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())
# An open element that the same element's start closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

_MARKUP = re.compile(r"<!--(?:.*?-->|.*)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)"
                     r"((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>?", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Block(NamedTuple):
    """Text between two block-level tags, what is known of its tag path, and its share of link text."""

    text: str
    path: frozenset
    links: float


def blocks(page: str, describe: Callable[[Collection[str]], frozenset] = frozenset) -> list[Block]:
    """The blocks of a page in order; character references are decoded, white space is one space.

    A block's path is the union of what ``describe`` makes of the words of each tag around it:
    its name, classes, id and role. Blocks whose tags add nothing new share one set, so tags
    that are never closed cost no more than others.
    """
    found: list[Block] = []
    stack: list[tuple[str, frozenset]] = []
    places: defaultdict[str, list[int]] = defaultdict(list)  # of the open tags in the stack, by name
    parts: list[str] = []
    at = linked = 0
    link = False

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) * link

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, stack[-1][1] if stack else frozenset(), min(1.0, linked / max(1, sum(map(len, parts))))))
        parts.clear()
        linked = 0

    while at < len(page):
        mark = _MARKUP.search(page, at)
        if not mark:
            add(page[at:])
            break
        add(page[at:mark.start()])
        at = mark.end()
        if not mark[2]:
            continue
        name, ends = mark[2].lower(), mark[1] == "/"
        if name in HIDDEN and not ends:
            if not mark[0].endswith("/>"):
                end = re.compile(f"</{re.escape(name)}[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in INLINE:
            if name == "a":
                link = not ends
            elif name == "br":
                add(" ")
            continue
        close()
        link = False
        if ends:
            while places[name]:
                last = stack.pop()[0]
                places[last].pop()
                if last == name:
                    break
        elif name not in VOID:
            if name in SELF_CLOSING and stack and stack[-1][0] == name:
                stack.pop()
                places[name].pop()
            names = [w.lower() for m in _NAMES.findall(mark[3]) for w in re.split(r"[\s_-]+", "".join(m)) if w]
            path, own = stack[-1][1] if stack else frozenset(), describe((name, *names))
            places[name].append(len(stack))
            stack.append((name, path if own <= path else path | own))
    close()
    return found
