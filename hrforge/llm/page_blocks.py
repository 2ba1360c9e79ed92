"""Splitting web pages into text blocks, each with the path of elements around it."""

from __future__ import annotations

import re
from html import unescape

_MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_RAW = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "noscript", "template", "textarea", "iframe", "svg")}
# elements that end the text block before them and after them
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select summary table tbody td"
    " tfoot th thead title tr ul".split()
)
_SPACES = {"br", "img", "input", "wbr", "hr"}
_CLOSED_BY = {"p": BLOCKS - {"p"} | {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}


def blocks(html: str | None) -> list[tuple[tuple[str, ...], str]]:
    """(path, text) of every non-empty block in page order. A path lists the names of the open block
    elements, each as its tag and its class, id and role words. Scripts, styles and comments are left
    out, character references decoded, and white space inside a block becomes one space."""
    html = html or ""
    out: list[tuple[tuple[str, ...], str]] = []
    stack: list[tuple[str, str]] = []
    text: list[str] = []

    def flush() -> None:
        if text:
            found = " ".join(unescape("".join(text)).split())
            if found:
                out.append((tuple(name for _, name in stack), found))
            text.clear()

    at = 0
    while m := _MARKUP.search(html, at):
        if m.start() > at:
            text.append(html[at : m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in _RAW and not m[1]:
            end = _RAW[tag].search(html, at)
            at = end.end() if end else len(html)
        elif tag in BLOCKS:
            flush()
            if m[1]:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == tag:
                        del stack[i:]
                        break
            elif tag != "hr":
                while stack and tag in _CLOSED_BY.get(stack[-1][0], ()):
                    stack.pop()
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[3])) if m[3] else ""
                stack.append((tag, f"{tag} {names}".strip().lower()))
        elif tag in _SPACES:
            text.append(" ")
    if at < len(html):
        text.append(html[at:])
    flush()
    return out
