"""Parse HTML into text blocks, skipping elements that the markup identifies as boilerplate."""

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML tags: void elements, elements that end a text block, and elements that never hold main content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd ul ol dl blockquote address figure figcaption caption".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside body br center details dialog div fieldset footer form header hr html main menu nav section "
    "summary table td th tr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
# Common class, id and ARIA role names that indicate boilerplate, and those that indicate the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe widget".split()
)
ARTICLE_NAME = re.compile(
    r"\b(?:article|entry|post|story)[-_]?(?:body|content|text)\b|(?<!\S)article(?!\S)"
)
SITE_HEADER = re.compile(r"(?<!\S)(?:(?:site|main|top)[-_]?)?(?:header|bar)(?!\S)")
# Modifier classes such as "has-sidebar" or "tag-social" don't mean that the element itself is boilerplate.
MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
# Generated names such as "x3ad9f" can contain keywords by chance.
GENERATED_NAME = re.compile(r"(?<![a-z\d])[a-z]*+\d++[a-z][a-z\d]*")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Maps a start tag to the tags it implicitly closes when they are the innermost open block.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}


class Block(NamedTuple):
    """A paragraph-level text block and its position in the DOM. Elements are numbered from 1 in document order."""

    text: str
    markup_before: str
    tag: str
    linked_share: float
    container: int
    container_style: int
    article: int
    in_main: bool

    @property
    def in_root(self) -> bool:
        return self.container == 0


class _Element(NamedTuple):
    """An open element and the state it inherits from its ancestors.

    `suspect` marks forms and elements with boilerplate names. Their text is dropped, except in a nested main element.
    """

    tag: str = ""
    block_tag: str = ""
    path: int = 0
    container: int = 0
    container_style: int = 0
    article: int = 0
    in_main: bool = False
    linked: bool = False
    dropped: bool = False
    suspect: bool = False


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._elements = 0
        self._markup = []
        self._parts = []
        self._linked = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            link_density = self._linked / len(text)
            position = (
                element.container,
                element.container_style,
                element.article,
                element.in_main,
            )
            self.blocks.append(
                Block(
                    text,
                    " ".join(self._markup),
                    element.block_tag,
                    link_density,
                    *position,
                )
            )
            self._markup = []
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
            self._markup.append(f"<{tag}>")
        if tag not in VOID_TAGS:
            self._open.append(self._enter(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def _enter(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        (
            _,
            block_tag,
            path,
            container,
            style,
            article,
            in_main,
            linked,
            dropped,
            suspect,
        ) = self._open[-1]
        self._elements += 1
        names = ""
        is_main = tag == "main" or attrs.get("role") == "main"
        if attrs and not (dropped or is_main or tag in ("html", "body")):
            names = " ".join(
                attrs.get(key) or "" for key in ("class", "id", "role", "itemprop")
            ).lower()
            name_tokens = set(
                re.findall(
                    "[a-z]+", MODIFIER_CLASS.sub("", GENERATED_NAME.sub("", names))
                )
            )
            is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
            dropped = is_hidden or bool(HIDDEN_STYLE.search(attrs.get("style") or ""))
            suspect |= tag not in HEADING_TAGS and not BOILERPLATE_NAMES.isdisjoint(
                name_tokens
            )
        is_header = tag == "header" or bool(names and SITE_HEADER.search(names))
        dropped |= tag in BOILERPLATE_TAGS or (is_header and not (article or in_main))
        suspect = (suspect or tag == "form") and not is_main
        if not article and (tag == "article" or (names and ARTICLE_NAME.search(names))):
            article = self._elements
        if tag in BLOCK_TAGS:
            # Cells of a layout table serve different purposes despite identical markup, so each gets its own path.
            style_key = self._elements if tag == "td" else attrs.get("class")
            block_tag = tag
            path = zlib.crc32(f"{tag}.{style_key}".encode(), path)
            if tag not in PARAGRAPH_TAGS and tag not in ("html", "body"):
                container, style = self._elements, path
        in_main = in_main or is_main
        linked = linked or "href" in attrs
        return _Element(
            tag,
            block_tag,
            path,
            container,
            style,
            article,
            in_main,
            linked,
            dropped,
            suspect,
        )

    def handle_endtag(self, tag: str) -> None:
        # Ignore unmatched end tags, and inline end tags that would close a block element.
        if not self._open_tags[tag] or (
            self._open[-1].tag in BLOCK_TAGS
            and tag not in BLOCK_TAGS
            and tag not in BOILERPLATE_TAGS
        ):
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            self._markup.append(f"</{tag}>")
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not (self._open[-1].dropped or self._open[-1].suspect):
            self._parts.append(data)
            self._linked += len(data.strip()) * self._open[-1].linked


def read_blocks(html: str) -> list[Block]:
    """Return the page's text blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat "<![" as the start of a comment, but HTMLParser may raise an error on it.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.blocks
