"""Extract elements and their visible text from an HTML page. Runs inside Spark tasks.

A single regular expression tokenizes the page, and only the relevant tags are then paired, which
is several times faster than ``html.parser``.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from html import unescape

from placetally.functions.text import WHITE_SPACE

_MARKUP = re.compile(
    r"""(<(?:
        !--.*?(?:-->|\Z)
      | script(?=[\s/>]).*?(?:</script\s*+>|\Z)
      | style(?=[\s/>]).*?(?:</style\s*+>|\Z)
      | /?[a-z][^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?[^>=]*+)*+>?
    ))""",
    re.IGNORECASE | re.DOTALL | re.ASCII | re.VERBOSE,
)
_TAG = re.compile(
    r"<(/?)(?!script[\s/>]|style[\s/>])([a-z][^\s/>]*+)(.*)>", re.I | re.DOTALL
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_CHARACTER_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_SPACES = re.compile(f"[{WHITE_SPACE}]+")

# HTML elements that have no content.
_VOID_ELEMENTS = {
    "area",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}
# The open elements that each start tag implicitly closes, for pages that omit end tags.
_IMPLIED_END_TAGS = {
    "tr": ("tr",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "li": ("li",),
    "a": ("a",),
}
# Scope boundaries: a tag cannot close an element outside the nearest of these ancestors.
_TABLE_SCOPE = ("table",)
_LIST_SCOPE = ("table", "ul", "ol")


@dataclass(slots=True, eq=False)
class Tag:
    """A start or end tag. Comments, scripts and styles are tags with an empty name."""

    name: str
    closing: bool
    hidden: bool
    attributes: dict[str, str]


@dataclass(slots=True, eq=False)
class Element:
    """An element spanning tag indexes ``start`` to ``end`` of its page."""

    tag: Tag
    start: int
    end: int
    parent: "Element | None"


class PageReader:
    """Parses pages one at a time, caching parsed tags and decoded entities across pages."""

    def __init__(self):
        self._read_tag = cache(_read_tag)
        self._decode = cache(_decode)
        self._texts: list[str] = []

    def open(
        self,
        html: str,
        selector: str,
        tag_names: Sequence[str],
        limit: int | None = None,
    ) -> list[Element] | None:
        """Return the first match of ``tag``, ``.class`` or ``tag.class``, then its descendants.

        Descendants are in document order and include all that match ``tag_names``, until ``limit``
        elements with the first name are closed. Return None if there is no match or it is unclosed.
        """
        tokens = _MARKUP.split(html)
        tags, self._texts = list(map(self._read_tag, tokens[1::2])), tokens[2::2]
        container = _find_container(tags, selector)
        if container is None:
            return None
        descendants = _pair_tags(tags, container, tag_names, limit)
        for element in descendants:
            if element.tag.name == "br" and not element.tag.hidden:
                self._texts[element.start] = " " + self._texts[element.start]
        for element in descendants:
            if element.tag.hidden:
                self._texts[element.start : element.end] = [""] * (
                    element.end - element.start
                )
        return [container, *descendants]

    def text(self, element: Element) -> str:
        """Return the visible text of an element in the current page, with whitespace collapsed."""
        fragments = self._texts[element.start : element.end]
        text = "".join(fragments)
        if "&" in text:
            text = "".join(map(self._decode, fragments))
        if "  " in text or not text.isprintable():
            text = _SPACES.sub(" ", text)
        return text.strip(" ")


def _read_tag(source: str) -> Tag:
    match = _TAG.fullmatch(source)
    slash, name, attribute_text = match.groups() if match else ("", "", "")
    pairs = reversed(_ATTRIBUTE.findall(attribute_text))
    attributes = {key.lower(): "".join(values) for key, *values in pairs}
    hidden = _DISPLAY_NONE.search(attributes.get("style", ""))
    return Tag(name.lower(), bool(slash), bool(hidden), attributes)


def _decode(text: str) -> str:
    # Python rejects character references with thousands of digits. Eight are still out of range.
    return unescape(_CHARACTER_NUMBER.sub(r"&#\1", text))


def _find_container(tags: list[Tag], selector: str) -> Element | None:
    tag_name, _, class_name = selector.partition(".")
    for start, tag in enumerate(tags):
        if tag.closing or not tag.name or tag_name.lower() not in ("", tag.name):
            continue
        if not class_name or class_name in tag.attributes.get("class", "").split():
            depth = 0
            for end in (i for i in range(start, len(tags)) if tags[i].name == tag.name):
                depth += -1 if tags[end].closing else 1
                if depth == 0:
                    return Element(tag, start, end, None)
            break
    return None


def _pair_tags(
    tags: list[Tag], root: Element, tag_names: Sequence[str], limit: int | None
) -> list[Element]:
    """Return the descendants of ``root`` that match ``tag_names`` or affect the text of a match."""
    tracked_names = {
        "br",
        *tag_names,
        *_LIST_SCOPE,
        *(tag.name for tag in set(tags) if tag.hidden),
    }
    tracked_names.update(*(_IMPLIED_END_TAGS.get(name, ()) for name in tag_names))
    elements, current, match_count = [], root, 0
    for index, tag in enumerate(tags[root.start + 1 : root.end], root.start + 1):
        name = tag.name
        if name not in tracked_names:
            continue
        if current is root and limit is not None and match_count >= limit:
            break
        if name in _VOID_ELEMENTS:
            elements.append(Element(tag, index, index, current))
        elif not tag.closing:
            if name in _IMPLIED_END_TAGS:
                current = _close_element(current, _IMPLIED_END_TAGS[name], index)
            current = Element(tag, index, root.end, current)
            elements.append(current)
            match_count += name == tag_names[0]
        elif name == current.tag.name and current is not root:
            current.end, current = index, current.parent
        else:
            current = _close_element(current, (name,), index)
    return elements


def _close_element(current: Element, tag_names: Sequence[str], end: int) -> Element:
    """Close the nearest open element in ``tag_names``, if any; return the new current element."""
    scope = _LIST_SCOPE if "li" in tag_names else _TABLE_SCOPE
    target = current
    while target.parent and target.tag.name not in tag_names:
        if target.tag.name in scope:
            return current
        target = target.parent
    while target.parent and current is not target.parent:
        current.end, current = end, current.parent
    return current
