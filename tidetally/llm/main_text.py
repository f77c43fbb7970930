"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share a tag path, and are longer and more punctuated than the rest of the
page. Length and punctuation are aggregated by path, smoothed across neighbouring paths and combined
into one score. All blocks are kept for the paths that score close to the maximum.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import Column

from tidetally.llm.blocks import map_texts
from tidetally.llm.tag_paths import Block, Page, Role, TagPath

_PUNCTUATION = ".,;:!?。，、！？،।"
# Elements that structure text, as opposed to layout elements that divide a page into regions.
_TEXT_TAGS = set(
    "address blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre section ul".split()
)
# Decay factor applied when a path's ratios propagate outside its region.
_REGION_DECAY = 0.2
# Weight of text outside articles, on pages that have article markup.
_OUTSIDE_ARTICLE_WEIGHT = 0.05

Ratios = tuple[float, ...]


def extract_main_text(html: Column | str, threshold: float = 0.3) -> Column:
    """Extract the main text blocks of each full page, in order and separated by blank lines.

    HTML entities are decoded and whitespace within a block is collapsed. A path is kept if it
    scores at least `threshold` times the maximum, so tied paths are kept or dropped together. Null
    or empty pages, and pages with only links and boilerplate, yield an empty string. Duplicate
    pages yield identical text, no other column is read, and empty input produces no rows.
    """
    return map_texts(
        html, lambda pages: [main_text(page, threshold) for page in pages], "string"
    )


def main_text(html: str, threshold: float = 0.3) -> str:
    """Extract the main text of a single page. See `extract_main_text`."""
    page = Page(html)
    scores = score_paths(page)
    min_score = threshold * max(scores.values(), default=0)
    content_paths = {
        path for path, score in scores.items() if score >= min_score and score > 0
    }
    return "\n\n".join(
        block.text for block in page.blocks if block.path in content_paths
    )


def score_paths(page: Page) -> dict[TagPath, float]:
    """Return the combined score of each non-boilerplate path that contains text."""
    boilerplate_paths = _find_boilerplate_paths(page)
    blocks_by_path: dict[TagPath, list[Block]] = defaultdict(list)
    for block in page.blocks:
        if block.path not in boilerplate_paths:
            blocks_by_path[block.path].append(block)
    smoothed = _smooth(page, blocks_by_path)
    base_scores = {
        path: math.prod(smoothed[path]) ** (1 / len(smoothed[path]))
        for path in blocks_by_path
    }
    max_score = max(base_scores.values(), default=0)
    has_article = any(path.in_article for path in blocks_by_path)

    scores = {}
    for path, blocks in blocks_by_path.items():
        # A headline is usually one region away from its body text, so undo one decay step.
        score = (
            min(max_score, base_scores[path] / _REGION_DECAY)
            if path.tag == "h1"
            else base_scores[path]
        )
        if has_article and not path.in_article:
            score *= _OUTSIDE_ARTICLE_WEIGHT
        if not (path.tag == "h1" and path.in_article):
            score *= (
                min(
                    1.0,
                    2
                    * _count_non_link_characters(blocks)
                    / sum(len(block.text) for block in blocks),
                )
                ** 3
            )
        scores[path] = score
    return scores


def _compute_ratios(blocks: list[Block]) -> Ratios:
    """Return a path's total non-link length, its mean per block, and 1 + punctuation per block."""
    length = _count_non_link_characters(blocks)
    punctuation_count = sum(
        map("".join(block.text for block in blocks).count, _PUNCTUATION)
    )
    return length, length / len(blocks), 1 + punctuation_count / len(blocks)


def _smooth(
    page: Page, blocks_by_path: dict[TagPath, list[Block]]
) -> dict[TagPath, Ratios]:
    """Propagate maximum ratios to neighbouring paths, decaying them each time they leave a region.

    This lets headings, lists and tables inherit the ratios of the surrounding paragraphs.
    """
    smoothed: dict[TagPath, Ratios] = defaultdict(lambda: (0.0, 0.0, 0.0))
    smoothed.update(
        {path: _compute_ratios(blocks) for path, blocks in blocks_by_path.items()}
    )
    for path in reversed(page.paths[1:]):
        is_text_element = path.tag in _TEXT_TAGS or (
            path.tag == "div" and path.elements > 1
        )
        same_region = path.parent.in_article or (
            is_text_element and not path.in_article
        )
        propagated = tuple(
            ratio * (1 if same_region else _REGION_DECAY) for ratio in smoothed[path]
        )
        smoothed[path.parent] = tuple(map(max, smoothed[path.parent], propagated))
    for path in page.paths[1:]:
        smoothed[path] = tuple(map(max, smoothed[path], smoothed[path.parent]))
    return smoothed


def _find_boilerplate_paths(page: Page) -> set[TagPath]:
    """Return boilerplate paths, exempting suspected ones that wrap the headline and most text."""
    lengths: Counter[TagPath] = Counter()
    for block in page.blocks:
        lengths[block.path] += len(block.text) - block.linked
    headline_paths = {path for path in page.paths if path.tag in ("h1", "main")}
    for path in reversed(page.paths[1:]):
        if path.role is not Role.FURNITURE:
            lengths[path.parent] += lengths[path]
            if path in headline_paths:
                headline_paths.add(path.parent)

    boilerplate_paths: set[TagPath] = set()
    for path in page.paths:
        has_most_text = 2 * lengths[path] > lengths[page.paths[0]]
        is_wrapper = has_most_text and path in headline_paths and path.tag != "header"
        is_likely_boilerplate = path.role is Role.SUSPECT and not is_wrapper
        if (
            is_likely_boilerplate
            or path.role is Role.FURNITURE
            or path.parent in boilerplate_paths
        ):
            boilerplate_paths.add(path)
    return boilerplate_paths


def _count_non_link_characters(blocks: list[Block]) -> int:
    return sum(len(block.text) - block.linked for block in blocks)
