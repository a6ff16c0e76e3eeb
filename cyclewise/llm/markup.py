"""Parse HTML into blocks of text and the branches they hang on, tolerating broken markup."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

# A comment or declaration, a tag, or text. Attribute values in quotes may hold ">".
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.S,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""")

# Elements whose content is no part of the page's text; it runs up to their own end tag.
HIDDEN = frozenset("script style title textarea noscript template iframe noembed noframes svg canvas".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
# Elements that run within a line; all others are blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr output "
    "progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# What an opening tag ends if it was left open: items and cells of the same list or table.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
}
SCOPES = frozenset("ul ol dl select table".split())


@dataclass(slots=True)
class Branch:
    """A block element with everything inside it, as ranges of later branches and of blocks."""

    tag: str
    style: str  # its class, id and role
    parent: int
    first_block: int
    end_block: int = 0
    end: int = 0


def parse(html: str) -> tuple[list[Branch], list[str]]:
    """All branches in page order, the page itself first, and all blocks of text.

    A block is what stands between the borders of block elements, with character references decoded
    and white space, line breaks included, turned into one space; empty ones are left out.
    """
    branches = [Branch("html", "", -1, 0)]
    blocks: list[str] = []
    opened, line = [0], []
    counts = {"html": 1}  # open elements by tag

    def flush() -> None:
        text = " ".join("".join(line).split())
        if text:
            blocks.append(text)
        line.clear()

    def close(tags: set[str], scopes: frozenset[str]) -> None:
        """End the nearest open element with one of these tags, and all that is open inside it."""
        if not any(counts.get(t) for t in tags):
            return
        for k in range(len(opened) - 1, 0, -1):
            tag = branches[opened[k]].tag
            if tag in tags:
                for b in opened[k:]:
                    branches[b].end_block, branches[b].end = len(blocks), len(branches)
                    counts[branches[b].tag] -= 1
                del opened[k:]
                return
            if tag in scopes:
                return

    at = 0
    while found := TOKEN.match(html, at):
        at = found.end()
        if found["text"]:
            line.append(unescape(found["text"]))
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag in INLINE:
            line.append(" " * (tag == "br"))
            continue
        if tag in HIDDEN:
            if not found["end"]:
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, at)
                at = end.start() if end else len(html)
            continue
        flush()
        if found["end"]:
            close({tag}, frozenset() if tag in SCOPES else SCOPES)
            continue
        if tag == "html":
            continue
        close({"p"}, SCOPES)
        if tag in ENDS:
            close(ENDS[tag], SCOPES)
        values = ATTRIBUTE.findall(found["attributes"])
        style = " ".join((a or b or c).lower() for name, a, b, c in values if name.lower() in ("class", "id", "role"))
        branches.append(Branch(tag, style, opened[-1], len(blocks), len(blocks), len(branches) + 1))
        if tag not in VOID:
            opened.append(len(branches) - 1)
            counts[tag] = counts.get(tag, 0) + 1
    flush()
    for b in opened:
        branches[b].end_block, branches[b].end = len(blocks), len(branches)
    return branches, blocks
