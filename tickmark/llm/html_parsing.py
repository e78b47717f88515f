"""Parse possibly malformed HTML into text blocks and their DOM paths."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import xxhash

# Matches a comment, a non-content element, a tag or a declaration, any of which may be truncated.
MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Numeric character references too long for a code point, which may also exceed `int`'s digit limit.
OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{1000,};?")

# Tags grouped by their syntactic role in HTML.
INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small
    span strike strong sub sup time tt u var""".split()
)
IGNORED_TAGS = set(
    "area base body col embed head html img input link meta source track wbr".split()
)
CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    search share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)


@dataclass(eq=False, slots=True)
class Path:
    """A DOM path, representing all elements on a page with the same chain of tags and classes."""

    token: int
    parent: "Path | None"
    tag: str
    is_furniture: bool
    count: int = 0
    children: dict[str, "Path"] = field(default_factory=dict)


class Block(NamedTuple):
    """The text between two block-level tags, with its link character count."""

    token: int
    path: Path
    text: str
    link_chars: int


class Page:
    """A parsed page, with `blocks` in document order and `paths` ordered parents first."""

    def __init__(self, source: str) -> None:
        self.paths = [Path(0, None, "body", False, count=1)]
        self.blocks: list[Block] = []
        self._open = [("body", self.paths[0])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

        parts = iter(MARKUP.split(source))
        self._add_text(next(parts))
        for _, slash, tag, attributes, text in zip(*[parts] * 5):
            if tag:
                self._add_tag(tag.lower(), attributes, bool(slash))
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._pieces.append(text)
        if self._open_tags["a"]:
            self._link_chars += len(text)

    def _add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag in ("br", "hr"):
            self._pieces.append(" ")
        elif is_end_tag and self._open_tags[tag]:
            self._close(tag)
        elif tag in IGNORED_TAGS:
            return
        elif not is_end_tag and not (tag == "svg" and attributes.endswith("/")):
            self._start(tag, attributes)
        elif tag not in INLINE_TAGS:
            self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        label, is_boilerplate = _classify_element(tag, attributes)
        path = self._open[-1][1]
        if tag not in INLINE_TAGS or is_boilerplate:
            self._end_block()
            while tag in CLOSED_BY.get(path.tag, ()) or (
                path.tag == "p" and tag not in INLINE_TAGS
            ):
                self._close(path.tag)
                path = self._open[-1][1]
            if label not in path.children:
                path.children[label] = Path(
                    _hash_token(f"<{label}", path), path, tag, is_boilerplate
                )
                self.paths.append(path.children[label])
            path = path.children[label]
            path.count += 1
        self._open.append((tag, path))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` element and any unclosed elements inside it."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, path = self._open[-1]
            if path is not self._open[-2][1]:
                self._end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            path = self._open[-1][1]
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(
                Block(_hash_token(f">{text}", path), path, text, link_chars)
            )
        self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's path label and whether it is boilerplate or hidden.

    Digits are stripped from the label because they vary between posts that share a template.
    """
    attrs = {name.lower(): value for name, value in ATTRIBUTE.findall(attributes)}
    identifiers = " ".join(
        attrs[name] for name in ("class", "id", "role") if name in attrs
    )
    words = [
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", identifiers)
    ]
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words)
    return " ".join([tag, *words, str(is_hidden)]), is_hidden or is_boilerplate


def _hash_token(content: str, parent: Path) -> int:
    """Hash a tag or text to a signed 64-bit token, seeded by `parent` to make it path-specific."""
    return xxhash.xxh3_64_intdigest(content.encode(), parent.token + 2**63) - 2**63
