"""Lenient HTML parser that builds an ``ElementTree`` from a possibly malformed page. Runs on executors.

As in a browser, names are case-insensitive, omitted end tags are implied, entities are decoded, inline end tags never
close blocks, and comments, scripts, styles, frames and templates have no child elements. Unlike a browser, it does not
reopen or reparent misnested elements. Parse time is linear in page length, regardless of nesting depth.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from html import unescape
from html.entities import html5
from xml.etree.ElementTree import Element, SubElement

COMMENT_TAG = "#comment"

_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "iframe",
    "xmp",
    "noembed",
    "noframes",
)
_ATTRIBUTE_LIST_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)[^>=]*+)*+"""
# Matches the content of a <thead> or <tbody> that contains only rows, cells and text.
_PLAIN_ROWS_PATTERN = (
    r"(?:(?<=<thead>|<tbody>)[^<]*+(?:</?t[rdh][\s>][^<]*+)*+(?=</t(?:head|body)>))?"
)


def _compile_token_pattern(skip_pattern: str = "") -> re.Pattern:
    """Compile the tokenizer for raw-text elements, start tags (or whole leaf elements), end tags, comments and other markup."""
    return re.compile(
        rf"""<(?:
            ({"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>((?:[^<]++|<(?!/\1[\s/>]))*+)[^>]*+>?
          | ([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>{skip_pattern}(?:([^<]*+)</\3>)?
          | /([a-z][^\s/>]*+)[^>]*+>
          | !--((?=-?>)|(?:[^-]++|-(?!-!?>))*+)(?:-{{0,2}}!?>|\Z)
          | [a-z!?/][^>]*+>?
        )""",
        re.ASCII | re.IGNORECASE | re.VERBOSE,
    )


_ALL_TOKENS = _compile_token_pattern()
_TOKENS_OUTSIDE_PLAIN_ROWS = _compile_token_pattern(_PLAIN_ROWS_PATTERN)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ATTRIBUTE_ENTITY_PATTERN = re.compile(
    r"&(?:#[xX]?[0-9a-fA-F]+;?|([0-9a-zA-Z]++(?:;|(?!=))))"
)
_LONG_CODE_POINT_PATTERN = re.compile(r"&#([0-9]{100,})")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TABLE_SECTION_TAGS = frozenset(("thead", "tbody", "tfoot"))
_CELL_SCOPE = frozenset(("td", "th", "caption", "table", "template"))
# Maps each table tag to its allowed parents and the parent that is implied when none of them is open.
_TABLE_PARTS = {
    **dict.fromkeys(("td", "th"), (frozenset(("tr",)), "tr")),
    "tr": (_TABLE_SECTION_TAGS, "tbody"),
    **dict.fromkeys(
        (*_TABLE_SECTION_TAGS, "caption", "colgroup"), (frozenset(("table",)), None)
    ),
}
# Maps other start tags to the open elements they implicitly close.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(
        "article div dl footer form h1 h2 h3 h4 h5 h6 header nav ol p pre section ul".split(),
        ("p",),
    ),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    "li": ("li",),
    "table": ("p", "table"),
}
_LIST_SCOPE = _CELL_SCOPE | {"dl", "ol", "ul"}
# Scope boundaries for matching an end tag to its open element. Other tags default to the cell scope.
_END_TAG_SCOPES = {
    **dict.fromkeys((*_TABLE_PARTS, "table"), ("table",)),
    "template": (),
}
# Block elements cannot be closed by an inline end tag. Formatting elements close even if they contain an open block.
_BLOCK_TAGS = frozenset(
    (
        *_IMPLIED_END_TAGS,
        *_END_TAG_SCOPES,
        *"address aside blockquote button center details fieldset figure main menu select".split(),
    )
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
# Self-closing syntax ("/>") is honoured inside these elements.
_FOREIGN_TAGS = ("svg", "math")
# Entry and character limits for the cross-page attribute cache. A single inline image can make up most of a page.
_KEPT_SOURCES, _KEPT_CHARACTERS = 10_000, 1 << 20


class _AttributeCache(dict):
    """Bounded cache of parsed attributes keyed by source text, since pages repeat the same few attribute strings."""

    _characters = 0

    def __missing__(self, source: str) -> dict[str, str]:
        if len(self) > _KEPT_SOURCES or self._characters > _KEPT_CHARACTERS:
            self.clear()
            self._characters = 0
        self._characters += len(source)
        attributes = self[source] = {}
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
            source
        ):
            attributes.setdefault(
                name.lower(),
                _ATTRIBUTE_ENTITY_PATTERN.sub(
                    _decode_attribute_entity, double_quoted or single_quoted or unquoted
                ),
            )
        return attributes


def _unescape_text(text: str) -> str:
    """Decode HTML entities, truncating very long numeric references to stay within Python's integer parsing limit."""
    if "&" not in text:
        return text
    return unescape(
        _LONG_CODE_POINT_PATTERN.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:10]}", text
        )
    )


def _decode_attribute_entity(match: re.Match) -> str:
    """Decode an entity in an attribute value. Names must match in full, so ``?a=1&copy=2`` is left unchanged."""
    return (
        _unescape_text(match[0]) if match[1] is None or match[1] in html5 else match[0]
    )


_ATTRIBUTE_CACHE = _AttributeCache()


class _OpenElementStack:
    """The stack of open elements, with depths indexed by tag so that lookups never scan the stack."""

    def __init__(self, root: Element):
        self.top = root
        # Each entry is (element or None once closed, open depths for its tag, depth of the innermost block).
        self._stack: list[tuple[Element | None, list[int], int]] = [(root, [], 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def push(self, element: Element) -> None:
        tag, depth = element.tag, len(self._stack)
        depths = self._depths[tag]
        depths.append(depth)
        self._stack.append(
            (element, depths, depth if tag in _BLOCK_TAGS else self._stack[-1][2])
        )
        self.top = element

    def innermost(self, tags: Collection[str], scope: Collection[str] = ()) -> int:
        """Return the depth of the innermost open element in ``tags`` within ``scope``, or 0 if there is none."""
        depth = 0
        for tag in tags:
            if (depths := self._depths[tag]) and depths[-1] > depth:
                depth = depths[-1]
        return 0 if depth and scope and depth < self.innermost(scope) else depth

    def close_from(self, depth: int) -> None:
        """Close the element at ``depth`` and all of its open descendants."""
        stack = self._stack
        while len(stack) > depth or stack[-1][0] is None:
            stack.pop()[1].pop()
        self.top = stack[-1][0]

    def end(self, tag: str) -> None:
        if tag == self.top.tag:
            self.close_from(len(self._stack) - 1)
        elif tag not in ("body", "html") and (
            depth := self.innermost((tag,), _END_TAG_SCOPES.get(tag, _CELL_SCOPE))
        ):
            if tag in _BLOCK_TAGS or depth > self._stack[-1][2]:
                self.close_from(depth)
            elif tag in _FORMATTING_TAGS:
                _, depths, block_depth = self._stack[depth]
                self._stack[depth] = None, [depths.pop()], block_depth

    def make_room(self, tag: str) -> bool:
        """Close and open the elements implied by a start tag. Return False to ignore it, e.g. a cell outside a table."""
        if tag not in _TABLE_PARTS:
            if tag in _IMPLIED_END_TAGS and (
                depth := self.innermost(_IMPLIED_END_TAGS[tag], _LIST_SCOPE)
            ):
                self.close_from(depth)
            elif tag == "a" and self._depths[tag]:
                self.end(tag)
            return True
        allowed_parents, implied_parent = _TABLE_PARTS[tag]
        if self.top.tag in allowed_parents:
            return True
        if depth := self.innermost(allowed_parents, ("table", "template")):
            self.close_from(depth + 1)
            return True
        if implied_parent and self.make_room(implied_parent):
            self.push(SubElement(self.top, implied_parent))
            return True
        return False


def parse(html: str | None, skip_plain_rows: bool = False) -> Element:
    """Parse HTML into a tree. Comments become ``COMMENT_TAG`` elements with their raw text in the ``text`` attribute.

    ``skip_plain_rows`` leaves table heads and bodies empty if they contain only rows, cells and text. These make up
    most of a page and are not needed when reading table footers.
    """
    pattern = _TOKENS_OUTSIDE_PLAIN_ROWS if skip_plain_rows else _ALL_TOKENS
    split_parts = iter(pattern.split(html or ""))
    root = Element("#page")
    root.text = _unescape_text(next(split_parts))
    stack = _OpenElementStack(root)
    text_fragments = {}
    tokens = zip(*[split_parts] * (pattern.groups + 1))
    for (
        raw_tag,
        raw_text,
        start_tag,
        attributes,
        leaf_text,
        end_tag,
        comment,
        text,
    ) in tokens:
        if start_tag:
            tag = start_tag.lower()
            if (tag == "td" and stack.top.tag == "tr") or stack.make_room(tag):
                element = SubElement(stack.top, tag, _ATTRIBUTE_CACHE[attributes])
                if tag == "template":
                    element = Element(tag)
                if leaf_text is not None:
                    element.text = _unescape_text(leaf_text)
                elif tag in _VOID_TAGS or (
                    attributes[-1:] == "/"
                    and (tag in _FOREIGN_TAGS or stack.innermost(_FOREIGN_TAGS))
                ):
                    pass
                elif tag in _RAW_TEXT_TAGS:
                    text = _skip_raw_text_element(tag, tokens)
                else:
                    stack.push(element)
            elif leaf_text:
                text = leaf_text + text
        elif end_tag:
            stack.end(end_tag.lower())
        elif comment is not None:
            SubElement(stack.top, COMMENT_TAG, text=comment)
        elif raw_tag:
            tag = raw_tag.lower()
            SubElement(stack.top, tag).text = (
                _unescape_text(raw_text) if tag in ("title", "textarea") else raw_text
            )
        if text:
            node, text_attr = (
                (stack.top[-1], "tail") if len(stack.top) else (stack.top, "text")
            )
            if existing_text := getattr(node, text_attr):
                text_fragments.setdefault((node, text_attr), [existing_text]).append(
                    _unescape_text(text)
                )
            else:
                setattr(node, text_attr, _unescape_text(text))
    for (node, text_attr), fragments in text_fragments.items():
        setattr(node, text_attr, "".join(fragments))
    return root


def _skip_raw_text_element(tag: str, tokens: Iterator[tuple]) -> str:
    """Skip a raw-text element with a self-closing start tag, since the slash has no effect outside SVG and MathML."""
    return next(
        (
            text
            for raw_tag, _, _, _, _, end_tag, _, text in tokens
            if (raw_tag or end_tag or "").lower() == tag
        ),
        "",
    )
