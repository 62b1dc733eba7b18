"""Select a page's main content from its text blocks, using how often each block repeats across pages."""

from collections import Counter
from collections.abc import Sequence

from ordermart.llm.markup import HEADING_TAGS, Block

# Repetition level of a block within its host: rarely repeated, on many pages, or on most pages.
UNIQUE, COMMON, EVERYWHERE = 0, 1, 2
MAX_LINKED_SHARE = 0.6


def _is_prose(block: Block) -> bool:
    return block.linked_share <= MAX_LINKED_SHARE or block.tag == "h1"


def _find_article_blocks(blocks: Sequence[Block]) -> list[int]:
    """Return the block indices of the best article element (by headline, then length), plus a preceding h1 if needed."""
    text_lengths = Counter()
    articles_with_h1 = {block.article for block in blocks if block.tag == "h1"}
    for block in filter(_is_prose, blocks):
        text_lengths[block.article] += len(block.text)
    best = max(
        text_lengths.keys() - {0},
        key=lambda article: (
            article in articles_with_h1,
            text_lengths[article],
            -article,
        ),
        default=0,
    )
    # A short article element without the headline is a teaser or a user comment.
    if not best or (
        best not in articles_with_h1
        and 0 in articles_with_h1
        and 2 * text_lengths[best] < text_lengths[0]
    ):
        return []
    article_indices = [i for i, block in enumerate(blocks) if block.article == best]
    preceding_headlines = [
        i
        for i in range(article_indices[0])
        if blocks[i].tag == "h1" and best not in articles_with_h1
    ]
    return preceding_headlines[-1:] + article_indices


def _find_unique_content_blocks(
    blocks: Sequence[Block], repeat_levels: Sequence[int], max_level: int
) -> list[int]:
    """Return the content block indices from the headline to the last page-specific block styled like the body."""
    in_main = any(block.in_main for block in blocks)
    candidates = [
        i
        for i, block in enumerate(blocks)
        if repeat_levels[i] <= max_level
        and block.in_main == in_main
        and _is_prose(block)
    ]
    headline = next((i for i in candidates if blocks[i].tag == "h1"), -1)
    if not (body := [i for i in candidates if i > headline]):
        return candidates
    text_lengths = Counter()
    for i in body:
        text_lengths[blocks[i].container] += len(blocks[i].text)
    # Treat the first container with enough text as the article, even if a comment below it is longer.
    min_length = max(text_lengths.values()) / (2 if headline < 0 else 5)
    first = next(i for i in body if text_lengths[blocks[i].container] >= min_length)
    last = max(
        i for i in body if blocks[i].container_style == blocks[first].container_style
    )
    if (
        headline < 0
        and first - 1 in candidates
        and blocks[first - 1].tag in HEADING_TAGS
    ):
        headline = first - 1
    selected = {
        i for i in candidates if (first if headline < 0 else headline) <= i <= last
    }
    # Keep link-heavy or repeated paragraphs inside the article's container. If that container is the
    # page root, only keep those between unique blocks.
    search_range = (
        range(first, last)
        if blocks[first].in_root
        else range(headline + 1, len(blocks))
    )
    return sorted(
        selected.union(
            i for i in search_range if blocks[i].container == blocks[first].container
        )
    )


def _drop_trailing_boilerplate(
    blocks: Sequence[Block], repeat_levels: Sequence[int], selected: list[int]
) -> list[int]:
    """Truncate at the first template heading after the body text, such as the start of a comment section."""
    body_style = next(
        (
            blocks[i].container_style
            for i in selected
            if blocks[i].tag == "p" and repeat_levels[i] == UNIQUE
        ),
        None,
    )
    body_end = max(
        (i for i in selected if blocks[i].container_style == body_style),
        default=len(blocks),
    )
    template_headings = (
        i
        for i in selected
        if i > body_end
        and blocks[i].tag in HEADING_TAGS
        and repeat_levels[i] == EVERYWHERE
    )
    cutoff = next(template_headings, len(blocks))
    return [i for i in selected if i < cutoff]


def _is_duplicate_page(blocks: Sequence[Block], repeat_levels: Sequence[int]) -> bool:
    """Return whether the page has no unique headline and shares nearly all non-template text with other pages."""
    text_lengths = Counter()
    for block, level in zip(blocks, repeat_levels, strict=True):
        if level == UNIQUE and block.tag in ("h1", "h2"):
            return False
        text_lengths[level] += len(block.text) * _is_prose(block)
    return text_lengths[COMMON] > 4 * text_lengths[UNIQUE]


def select_main_text(blocks: Sequence[Block], repeat_levels: Sequence[int]) -> str:
    """Return the article text, one block per line. A duplicate page keeps its article even though it is repeated."""
    levels = (
        (COMMON, EVERYWHERE)
        if _is_duplicate_page(blocks, repeat_levels)
        else (UNIQUE, COMMON, EVERYWHERE)
    )
    fallbacks = (
        _find_unique_content_blocks(blocks, repeat_levels, max_level)
        for max_level in levels
    )
    selected = _drop_trailing_boilerplate(
        blocks,
        repeat_levels,
        _find_article_blocks(blocks) or next(filter(None, fallbacks), []),
    )
    prose = [
        i
        for i in selected
        if _is_prose(blocks[i]) or blocks[i].tag in ("p", *HEADING_TAGS)
    ]
    return "\n".join(
        blocks[i].text
        for i in [j for j in prose if repeat_levels[j] < EVERYWHERE] or prose
    )
