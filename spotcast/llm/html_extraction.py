"""Extract the main text of web pages by removing boilerplate repeated across each host.

Each page is tokenised into a stream of tags and words. A host's streams are concatenated, and a
suffix array finds long token runs shared by distinct pages. A large host is split across many
tasks, whose intervals are then merged on their leading tokens, so page counts cover the whole host.

Blocks covered by repeated runs are dropped, and unique blocks are kept. Markup heuristics catch
what repetition misses: comments and rotating ads are unique but are still dropped. The body of an
``article`` element is a separate stream. Text repeated in most of the host's articles, such as a
disclaimer, is removed from it, while text quoted by only a few is kept.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    lower,
    md5,
    regexp_extract,
    struct,
    unhex,
    xxhash64,
)

from spotcast.llm.html_blocks import Block, Scope, parse_blocks
from spotcast.llm.staging import StagingArea
from spotcast.llm.suffix_array import suffix_intervals
from spotcast.llm.tasks import (
    Columns,
    map_slices,
    unique_column_name,
    with_computed_columns,
)
from spotcast.llm.words import (
    to_list_array,
    combine_hashes,
    ngram_hashes,
    split_words,
    segment_sums,
)

# Minimum length of a repeated run, in tokens.
NGRAM_TOKENS = 8
# Minimum count and fraction of a host's pages on which text must appear to be site template.
SITE_WIDE_PAGES, SITE_WIDE_SHARE = 3, 0.5
# Higher minimum page count inside articles: a small host's few articles may all share a quote.
ARTICLE_TEMPLATE_PAGES = 10
# A slice emits a run of article text if it appears on this fraction of the host's pages in the
# slice. Pages are in hash order, so site-wide runs almost always qualify; a miss only keeps text.
_MIN_REPORTED_SHARE = SITE_WIDE_SHARE / 4

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace a ``text`` column with the main text extracted from each row's ``html``.

    Blocks are joined in document order, separated by a blank line. The text is empty if the HTML
    is null or entirely boilerplate. Rows with the same host and HTML count as one page. If a page
    is the only one on its host, or its ``url`` has no host, only markup heuristics apply.
    """
    temp_name = unique_column_name(pages, "repeats")
    repeats = _find_host_repeats(pages).select(struct("*").alias(temp_name))
    repeats_col = col(temp_name)
    joined = pages.join(repeats, _page_key() == repeats_col["page_key"], "left")
    inputs = (
        repeats_col["runs"]["position"],
        repeats_col["runs"]["n_pages"],
        repeats_col["host_pages"],
    )
    return with_computed_columns(
        joined, _extract_main_text_batch, "text string", "html", *inputs
    ).drop(temp_name)


def _find_host_repeats(pages: DataFrame) -> DataFrame:
    """Return the start positions and page counts of the repeated ``runs`` for each ``page_key``."""
    keyed_pages = pages.filter(_host() != "").select(
        "html", xxhash64(_host()).alias("host"), _page_key().alias("page_key")
    )
    keyed_pages = keyed_pages.withColumn("page", xxhash64("page_key"))
    with StagingArea(pages.sparkSession, "html_extraction") as staging:
        distinct_pages = staging.step(keyed_pages.drop("html").distinct())
        pages_by_host = (
            keyed_pages.repartitionByRange("host", "page")
            .dropDuplicates(["host", "page"])
            .sortWithinPartitions("host", "page")
            .select("html", "host", "page")
        )
        schema = (
            "run long, n_pages long, suffixes array<struct<page: long, position: int>>"
        )
        intervals = staging.step(
            map_slices(pages_by_host, _compute_suffix_intervals, schema)
        )
        run_counts = intervals.groupBy("run").agg(F.sum("n_pages").alias("n_pages"))
        runs = (
            intervals.drop("n_pages")
            .join(run_counts.filter("n_pages > 1"), "run")
            .select("n_pages", inline("suffixes"))
            .groupBy("page")
            .agg(collect_list(struct("position", "n_pages")).alias("runs"))
        )
        host_sizes = distinct_pages.groupBy("host").agg(count("*").alias("host_pages"))
        page_repeats = distinct_pages.join(host_sizes, "host").join(runs, "page")
        return staging.result(page_repeats.select("page_key", "runs", "host_pages"))


def _host() -> Column:
    return regexp_extract(lower("url"), _HOST_PATTERN, 1)


def _page_key() -> Column:
    return unhex(md5(concat_ws(" ", _host(), "html")))


def _compute_suffix_intervals(
    htmls: pa.Array, hosts: pa.Array, pages: pa.Array
) -> Columns:
    """Build a suffix array over the pages' streams and return one row per common-run interval."""
    streams = [
        stream for html in _decode_html(htmls) for stream in _Page(html).streams()
    ]
    words = split_words(pa.array(streams, pa.string()))
    hosts = hosts.to_numpy()
    page_idx, in_body = np.divmod(words.owners, 2)
    tokens = combine_hashes([(hosts[page_idx] ^ in_body).view(np.uint64), words.hashes])
    suffixes, interval_ids = suffix_intervals(tokens, NGRAM_TOKENS)
    within_stream = suffixes + NGRAM_TOKENS <= words.bounds[words.owners[suffixes] + 1]
    suffixes = suffixes[within_stream]
    interval_ids = interval_ids[within_stream]

    is_start = np.diff(interval_ids, prepend=0) > 0
    first_suffixes = suffixes[is_start]
    bounds = np.append(np.flatnonzero(is_start), len(suffixes))
    n_pages = segment_sums(
        is_start | (np.diff(page_idx[suffixes], prepend=-1) != 0), bounds
    )
    keep_mask = (in_body[first_suffixes] == 0) | (
        n_pages >= _min_pages_to_report(hosts)[page_idx[first_suffixes]]
    )
    suffixes = suffixes[np.repeat(keep_mask, np.diff(bounds))]
    bounds = np.append(0, np.diff(bounds)[keep_mask].cumsum())

    suffix_pages = page_idx[suffixes]
    occurrences = {
        "page": pages.take(suffix_pages),
        "position": suffixes - words.bounds[2 * suffix_pages],
    }
    return {
        "run": ngram_hashes(tokens, NGRAM_TOKENS)[first_suffixes[keep_mask]].view(
            np.int64
        ),
        "n_pages": n_pages[keep_mask],
        "suffixes": to_list_array(
            pa.record_batch(occurrences).to_struct_array(), bounds
        ),
    }


def _min_pages_to_report(hosts: np.ndarray) -> np.ndarray:
    """Return, per page, the minimum in-slice page count required to emit a run of its article."""
    _, host_idx, host_sizes = np.unique(hosts, return_inverse=True, return_counts=True)
    may_span_slices = (hosts == hosts[0]) | (hosts == hosts[-1])
    full_host_threshold = np.maximum(
        ARTICLE_TEMPLATE_PAGES, SITE_WIDE_SHARE * host_sizes[host_idx]
    )
    return np.where(
        may_span_slices, _MIN_REPORTED_SHARE * host_sizes[host_idx], full_host_threshold
    )


def _extract_main_text_batch(htmls: pa.Array, *repeats: pa.Array) -> Columns:
    rows = zip(
        _decode_html(htmls), *[column.to_pylist() for column in repeats], strict=True
    )
    texts = [
        _Page(html).main_text(starts or (), n_pages or (), host_pages or 1)
        for html, starts, n_pages, host_pages in rows
    ]
    return {"text": texts}


def _decode_html(htmls: pa.Array) -> list[str]:
    return [
        (html or b"").decode(errors="replace")
        for html in htmls.cast(pa.binary()).to_pylist()
    ]


class _Page:
    """A parsed page: its blocks and their corresponding token stream segments."""

    def __init__(self, html: str) -> None:
        self.blocks = parse_blocks(html)
        article_blocks = [
            b for b in self.blocks if b.scope == Scope.ARTICLE and not b.furniture
        ]
        self._article_slot = _select_main_slot([(block, 1) for block in article_blocks])
        # (block index, segment) pairs outside and inside the article body.
        self._around: list[tuple[int | None, str]] = []
        self._within: list[tuple[int | None, str]] = []
        for slot, blocks in groupby(enumerate(self.blocks), lambda item: item[1].slot):
            segments = [
                (index, f"<{block.tag}> {block.text}") for index, block in blocks
            ]
            if slot == self._article_slot:
                self._within += segments
                segments = [(None, "<article>")]
            self._around += segments

    def streams(self) -> list[str]:
        """Return the token streams outside and inside the article body."""
        return [
            " ".join(segment for _, segment in part)
            for part in (self._around, self._within)
        ]

    def main_text(
        self, starts: Sequence[int], n_pages: Sequence[int], host_pages: int
    ) -> str:
        """Return the text after removing the given repeated runs and markup-flagged boilerplate."""
        threshold = max(SITE_WIDE_PAGES, SITE_WIDE_SHARE * host_pages)
        block_freqs = list(
            zip(self.blocks, self._spreads(starts, n_pages), strict=True)
        )
        block_freqs = self._without_article_template(
            block_freqs, max(threshold, ARTICLE_TEMPLATE_PAGES)
        )
        candidates = [
            (b, freq) for b, freq in block_freqs if freq < threshold and not b.furniture
        ]
        if not candidates:
            return ""
        h1_scope = max(
            (block.scope for block, _ in candidates if block.tag == "h1"),
            default=Scope.PAGE,
        )
        body_slot = _select_main_slot(
            [(block, freq) for block, freq in candidates if block.scope >= h1_scope]
        )
        # The whole page may be a duplicate, so only text more frequent than its body is template.
        body_freq, body_scope = min(
            (freq, block.scope) for block, freq in candidates if block.slot == body_slot
        )

        def is_main_content(block: Block, freq: int) -> bool:
            in_scope = (
                block.scope >= body_scope
                or block.tag == "h1"
                and block.scope == h1_scope
            )
            return (
                block.slot == body_slot
                or freq <= body_freq
                and in_scope
                and not block.mostly_links
            )

        return "\n\n".join(
            block.text for block, freq in candidates if is_main_content(block, freq)
        )

    def _without_article_template(
        self, block_freqs: Sequence[tuple[Block, int]], threshold: float
    ) -> list[tuple[Block, int]]:
        """Drop site-wide blocks from the article body and set its other blocks' page counts to 1.

        If all of the body except its headline is site-wide, keep it as a widely duplicated article.
        """
        slot = self._article_slot
        is_duplicate = all(
            freq >= threshold
            for b, freq in block_freqs
            if b.slot == slot and b.tag != "h1"
        )
        return [
            (block, 1 if block.slot == slot else freq)
            for block, freq in block_freqs
            if block.slot != slot or freq < threshold or is_duplicate
        ]

    def _spreads(self, starts: Sequence[int], n_pages: Sequence[int]) -> list[int]:
        """Return each block's page frequency: the lower median of its tokens' page counts."""
        lengths = [
            (index, segment.count(" ") + 1)
            for index, segment in self._around + self._within
        ]
        token_freqs = [1] * sum(length for _, length in lengths)
        for freq, start in sorted(zip(n_pages, starts, strict=True)):
            token_freqs[start : start + NGRAM_TOKENS] = [freq] * NGRAM_TOKENS
        block_freqs, start = [1] * len(self.blocks), 0
        for index, length in lengths:
            if index is not None:
                block_freqs[index] = sorted(token_freqs[start : start + length])[
                    (length - 1) // 2
                ]
            start += length
        return block_freqs


def _select_main_slot(block_freqs: Sequence[tuple[Block, int]]) -> int | None:
    """Return the slot with the highest word count, weighted by inverse page frequency."""
    weights: Counter[int] = Counter()
    for block, freq in block_freqs:
        weights[block.slot] += block.n_words / freq
    return max(weights, key=weights.get, default=None)
