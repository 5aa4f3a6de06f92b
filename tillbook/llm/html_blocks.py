"""Parse HTML into blocks of visible text, each with its ancestor element path."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements that start a new text block. All others, such as links and emphasis, are treated as inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section select summary "
    "table tbody td tfoot th thead tr ul".split()
)
LINE_BREAKS = frozenset(("br", "hr"))
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_ENDS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Truncate paths to this many innermost distinct markers, regardless of nesting depth.
MAX_PATH_MARKERS = 64

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<unseen>script|style|title|textarea|noscript|template|iframe|svg)
             (?=[\s>])[^>]*+(?<!/)>.*?(?:</(?P=unseen)\s*>|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
# Modifier classes describe an element's features or topic rather than its role.
_MODIFIER_CLASS = re.compile(
    r"(?<![\w-])(?:has|with|without|no|tag|category)[-_][\w-]+"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class Block(NamedTuple):
    """A block of whitespace-normalized text with its enclosing tag and link density.

    ``path`` lists the *markers* of the ancestor elements, outermost first: tags such as ``div``, and tokens from their
    classes, ids and roles, such as ``.sidebar``.
    """

    text: str
    tag: str
    path: tuple[str, ...]
    link_share: float


def extract_text_blocks(page: str) -> list[Block]:
    """Extract text blocks in document order in a single pass, tolerating missing, unmatched and truncated tags."""
    blocks, parts, link_chars, in_link = [], [], 0, False
    stack, open_tags, position = [("", ())], Counter(), 0

    def flush_block() -> None:
        nonlocal link_chars
        raw_text = "".join(parts)
        if text := " ".join(raw_text.split()):
            blocks.append(Block(text, *stack[-1], min(1.0, link_chars / len(text))))
        parts.clear()
        link_chars = 0

    def pop_open_tag() -> str:
        open_tags[stack[-1][0]] -= 1
        return stack.pop()[0]

    for match in _MARKUP.finditer(page):
        if match.start() > position:
            parts.append(_unescape_entities(page[position : match.start()]))
            link_chars += len(parts[-1].strip()) * in_link
        position, tag = match.end(), (match["tag"] or "").lower()
        if tag == "a":
            in_link = not match["end"] and "href" in match["attributes"].lower()
        elif tag in LINE_BREAKS:
            flush_block()
        elif match["end"] and (open_tags[tag] or tag == "p"):
            flush_block()
            in_link = False
            while open_tags[tag] and pop_open_tag() != tag:
                pass
        elif tag in BLOCK_TAGS and not match["end"]:
            flush_block()
            while stack[-1][0] == "p" or stack[-1][0] in IMPLIED_ENDS.get(tag, ()):
                pop_open_tag()
            stack.append((tag, _extend_path(stack[-1][1], tag, match["attributes"])))
            open_tags[tag] += 1
    parts.append(_unescape_entities(page[position:]))
    flush_block()
    return _unwrap_page_form(blocks)


def _unwrap_page_form(blocks: list[Block]) -> list[Block]:
    """Drop the form markers if a form wraps the whole page, including its ``h1``.

    Some frameworks generate such a wrapper, and it should not be treated as boilerplate.
    """
    if all("form" in block.path for block in blocks) and any(
        block.tag == "h1" for block in blocks
    ):
        paths = (
            tuple(marker for marker in block.path if marker not in ("form", ".form"))
            for block in blocks
        )
        return [block._replace(path=path) for block, path in zip(blocks, paths)]
    return blocks


def _unescape_entities(text: str) -> str:
    # Truncate numeric references to avoid Python's integer parsing limit. Valid code points have at most seven digits.
    return (
        html.unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))
        if "&" in text
        else text
    )


def _extend_path(path: tuple[str, ...], tag: str, attributes: str) -> tuple[str, ...]:
    # Page-level markers don't distinguish blocks. <main> resets the path because its ancestors can only be wrappers.
    if tag in ("html", "body"):
        return path
    if tag == "main":
        return (tag,)
    markers = [tag]
    if attributes:
        names = _MODIFIER_CLASS.sub("", " ".join(_NAMING_ATTRIBUTE.findall(attributes)))
        markers += [f".{word.lower()}" for word in _NAME_WORD.findall(names)]
        if "hidden" in _QUOTED.sub("", attributes).replace(
            "=", " "
        ).split() or _NOT_DISPLAYED.search(attributes):
            markers.append(".hidden")
    return tuple(dict.fromkeys([*path, *markers]))[-MAX_PATH_MARKERS:]
