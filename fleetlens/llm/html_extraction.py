"""Extract the main text of web pages by removing each site's template.

The first pass hashes every page's subtrees and counts them per host. The second removes those that
recur across many of the host's pages. Frequency counts miss rotating ads, comments, and menus on
single-page hosts, so elements that the markup identifies as boilerplate are removed as well.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from fleetlens.llm.html_page import Element, Page
from fleetlens.llm.rows import (
    vectorize_row_function,
    utf8_bytes,
    with_computed_columns,
    wrap_in_row_struct,
)
from fleetlens.scale.joins import lookup_join
from fleetlens.scale.scratch import stage, stage_with_cleanup
from fleetlens.scale.side_table import SideTable

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"
_ADDED_COLUMNS = ("text", "n_chars", "n_template_blocks")
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = {*_HEADING_TAGS, "p"}


@dataclass(frozen=True)
class RecurrenceThreshold:
    """The minimum count and fraction of a host's pages that a template subtree must appear on.

    The fraction is waived at `ample_pages` pages, e.g. for a section menu on a very large site.
    """

    min_pages: int
    min_share: float
    ample_pages: float = math.inf

    def holds(self, n_pages: Column, host_pages: Column) -> Column:
        """Return whether a subtree found on `n_pages` of a host's pages meets the threshold."""
        is_common = (n_pages >= self.min_share * host_pages) | (
            n_pages >= self.ample_pages
        )
        return (n_pages >= self.min_pages) & is_common


_ANYWHERE_THRESHOLD = RecurrenceThreshold(3, 0.05, ample_pages=1000)
_IN_MAIN_THRESHOLD = RecurrenceThreshold(10, 0.9, ample_pages=1000)
_IN_ARTICLE_THRESHOLD = RecurrenceThreshold(10, 0.9)


def find_site_templates(
    pages_df: DataFrame,
    default_threshold: RecurrenceThreshold = _ANYWHERE_THRESHOLD,
    article_threshold: RecurrenceThreshold = _IN_ARTICLE_THRESHOLD,
    main_threshold: RecurrenceThreshold = _IN_MAIN_THRESHOLD,
) -> DataFrame:
    """Return one row per `host` and template `subtree` hash in the pages (url, html).

    Real content can repeat too, so subtrees inside an article or elsewhere in the main element
    must meet a much higher threshold. Pages with the same main text are counted once.
    """
    return stage_with_cleanup(
        pages_df.sparkSession,
        lambda: _find_template_subtrees(
            _fingerprint_pages(pages_df),
            default_threshold,
            article_threshold,
            main_threshold,
        ),
    )


def extract_text(
    pages_df: DataFrame, templates_df: DataFrame | None = None
) -> DataFrame:
    """Add the main `text`, `n_chars` and `n_template_blocks` to each page (url, html).

    Templates are inferred from these pages unless `find_site_templates` output from an earlier
    crawl is given. The text has one line per block, with character references decoded and
    whitespace collapsed. It is empty if the html is null or has no visible text. Pages may have
    any length and nesting depth, and malformed markup is repaired. A page without a host has no
    template. Duplicate rows are preserved. Existing columns with the output names are overwritten.
    Empty input gives empty output.
    """

    def match_templates() -> DataFrame:
        fingerprints_df = _fingerprint_pages(pages_df)
        template_lookup = SideTable.measure(
            _find_template_subtrees(fingerprints_df)
            if templates_df is None
            else templates_df
        )
        subtrees_df = fingerprints_df.select(
            "host", "page", explode("subtrees").alias("subtree")
        )
        matched_df = lookup_join(
            subtrees_df, template_lookup, ["host", "subtree"], "page"
        )
        return matched_df.groupBy("page").agg(collect_set("subtree").alias("template"))

    templates_by_page = SideTable.measure(
        stage_with_cleanup(pages_df.sparkSession, match_templates)
    )
    keyed_df = wrap_in_row_struct(
        pages_df, _page_hash(), xxhash64("url").alias("spread"), replaced=_ADDED_COLUMNS
    )
    extracted_df = with_computed_columns(
        lookup_join(keyed_df, templates_by_page, ["page"], "spread", "left").select(
            "row", "template"
        ),
        [utf8_bytes("row.html"), col("template")],
        vectorize_row_function(_extract_page),
        "text string, n_chars long, n_template_blocks long",
    )
    return extracted_df.select("row.*", *_ADDED_COLUMNS)


def _extract_host() -> Column:
    return nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit("")).alias("host")


def _page_hash() -> Column:
    return xxhash64(_extract_host(), "html").alias("page")


def _fingerprint_pages(pages_df: DataFrame) -> DataFrame:
    """Hash the main `content` and `subtrees` of each `page` with a `host`, and stage the result."""
    fingerprints_df = with_computed_columns(
        pages_df.select(
            _extract_host(), _page_hash(), col("html").alias("content")
        ).filter("host IS NOT NULL"),
        [utf8_bytes("content")],
        vectorize_row_function(_fingerprint_page),
        "content binary, subtrees array<long>",
    )
    return stage(fingerprints_df)


def _find_template_subtrees(
    fingerprints_df: DataFrame,
    default_threshold: RecurrenceThreshold = _ANYWHERE_THRESHOLD,
    article_threshold: RecurrenceThreshold = _IN_ARTICLE_THRESHOLD,
    main_threshold: RecurrenceThreshold = _IN_MAIN_THRESHOLD,
) -> DataFrame:
    distinct_df = stage(
        fingerprints_df.groupBy("host", "content").agg(
            F.min("subtrees").alias("subtrees")
        )
    )
    host_page_counts = SideTable.measure(
        distinct_df.groupBy("host").agg(count("*").alias("host_pages"))
    )
    subtree_counts_df = (
        distinct_df.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(count("*").alias("n_pages"))
        .filter(
            col("n_pages")
            >= min(
                threshold.min_pages
                for threshold in (default_threshold, article_threshold, main_threshold)
            )
        )
    )
    count_columns = col("n_pages"), col("host_pages")
    is_template = (
        when(col("subtree") >= 0, default_threshold.holds(*count_columns))
        .when(col("subtree") % 2 == 0, article_threshold.holds(*count_columns))
        .otherwise(main_threshold.holds(*count_columns))
    )
    return (
        lookup_join(subtree_counts_df, host_page_counts, ["host"], "subtree")
        .filter(is_template)
        .select("host", "subtree")
    )


def _subtree_key(element: Element) -> int:
    """Return a subtree's grouping key: negative in main content, negative and even in an article."""
    if not (element.in_content or element.is_content):
        return element.digest
    return ~((element.digest & ~1) | element.in_article)


def _make_remaining_char_counter(
    page: Page, removed: list[Element]
) -> Callable[[Element], int]:
    """Return a function that counts an element's characters outside the `removed` elements."""
    depth_deltas = np.zeros(len(page.pieces) + 1, int)
    for element in removed:
        depth_deltas[element.start] += 1
        depth_deltas[element.end] -= 1
    lengths = page.piece_lengths()
    prefix_sums = [
        0,
        *np.cumsum((np.cumsum(depth_deltas)[:-1] == 0) * lengths).tolist(),
    ]
    return lambda element: prefix_sums[element.end] - prefix_sums[element.start]


def _find_boilerplate(page: Page) -> list[Element]:
    """Return the elements marked as boilerplate, excluding the article and its ancestors.

    The article is the first <article> with a headline. Failing that, the best candidate is
    preserved if only headings would remain without it. Text length is not a criterion.
    """
    boilerplate = [
        element
        for element in page.elements
        if element.is_chrome
        and not (
            element.tag == "form" and (element.has_headline or element.has_content)
        )
    ]
    candidates = [
        e for e in page.elements if (e.is_content or e.tag == "h1") and not e.is_aside
    ]
    if not candidates:
        return boilerplate
    article = min(
        candidates, key=lambda e: (e.tag != "article", not e.has_headline, e.start)
    )
    removable = [element for element in boilerplate if not element.covers(article)]
    if (
        len(removable) == len(boilerplate)
        or article.tag == "article"
        and article.has_headline
    ):
        return removable
    headings = [element for element in page.elements if element.tag in _HEADING_TAGS]
    return (
        boilerplate
        if _make_remaining_char_counter(page, boilerplate + headings)(page.whole)
        else removable
    )


def _extract_main_text(page: Page, template_blocks: list[Element]) -> str:
    """Return the page text with `template_blocks` and boilerplate removed.

    The text is narrowed to a content element only if it contains the headline and most of the
    remaining text. An article whose sibling has its own heading or paragraph is only part of the body.
    """
    removed = _find_boilerplate(page) + template_blocks
    count_remaining_chars = _make_remaining_char_counter(page, removed)
    remaining = list(filter(count_remaining_chars, page.elements))
    body = [
        e for e in remaining if e.tag == "h1" or e.in_article and e.tag in _PROSE_TAGS
    ]
    if not any(element.tag == "h1" for element in body):
        return page.text(page.whole, removed)
    start = min(e.start for e in body)
    end = max(e.end for e in body)
    candidates = [
        element
        for element in remaining
        if element.is_content
        and element.start <= start <= end <= element.end
        and 2 * count_remaining_chars(element) > count_remaining_chars(page.whole)
    ]
    return page.text(
        min(candidates, key=count_remaining_chars, default=page.whole), removed
    )


def _fingerprint_page(html: bytes) -> tuple:
    page = Page(html.decode(errors="replace"))
    content_hash = xxh3_128_digest(_extract_main_text(page, []).encode())
    return content_hash, sorted(set(map(_subtree_key, page.blocks())))


def _extract_page(html: bytes, template: list[int] | None) -> tuple:
    page = Page(html.decode(errors="replace"))
    template_keys = set(template or ())
    template_blocks = [
        element for element in page.blocks() if _subtree_key(element) in template_keys
    ]
    text = _extract_main_text(page, template_blocks)
    return text, len(text), len(template_blocks)
