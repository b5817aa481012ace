"""Extract the main text of web pages using a suffix array over each host's pages.

Each page is tokenized into a stream holding the DOM path and words of every text block. A host's
streams are concatenated, so long token runs shared by several distinct pages are adjacent in the
suffix array. Blocks covered by these runs are treated as site boilerplate. Blocks unique to a page
are used to locate its article and are kept.

Pages are batched into cohorts within their input partition. A cohort is only a unit of work: it is
parsed once, sorts its own suffixes, and is stored as a single compressed row. The pages containing
each run are then counted across the whole host (see ``run_counts``), so the extracted text does
not depend on which cohort a page is in.

Repetition cannot identify boilerplate that varies between pages, such as ads and user comments, or
any boilerplate on a single-page host. Content that the markup identifies as outside the article is
therefore removed as well.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pulsemart.llm.arrays import (
    balanced_slices,
    distinct,
    factorize,
    mix64,
    sizes_to_offsets,
    parent_indices,
)
from pulsemart.llm.columns import utf8_bytes
from pulsemart.llm.html_blocks import HEADING_TAGS, Block, Element, digest, parse_page
from pulsemart.llm.run_counts import RunCounter, Runs, flatten_hashes
from pulsemart.llm.steps import stored
from pulsemart.llm.suffixes import suffix_ranks
from pulsemart.llm.texts import Texts, Words, list_array

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"

# (minimum page count, minimum fraction of the host's pages). Articles quote each other, so text
# that looks like article prose is boilerplate only if it meets both thresholds. The thresholds are
# higher inside an explicitly marked-up article.
_SITE_WIDE_THRESHOLDS = (2, 0.6)
_SITE_WIDE_ARTICLE_THRESHOLDS = (5, 0.8)

# Schema of a stored cohort. The first three arrays have one entry per distinct page; ``page_of``
# and ``rows`` (added separately) have one per input row. The compressed columns hold one line per
# block, the distance back to each run's first occurrence, and the serialized page outlines.
_COHORT_SCHEMA = """hosts array<long>, versions array<long>, n_blocks array<long>, page_of array<int>,
    lines binary, distances binary, outlines binary, n_runs long"""


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = 6,
    cohort_pages: int = 200,
    cohort_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    Character references are decoded, whitespace is collapsed, and the retained blocks are joined
    with spaces. A repeated run must have at least ``min_tokens`` tokens, and the pages containing
    it are counted across the whole host. Each task processes about ``cohort_pages`` pages or
    ``cohort_bytes`` of HTML at a time, whichever is smaller.

    Null or empty HTML yields an empty string. Duplicate pages are counted once, but each gets an
    output row with the text. Pages without a URL are treated as a single host. Other columns are
    ignored.
    """
    host = F.xxhash64(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1))
    html_df = pages.select(
        "page_id", "url", utf8_bytes("html").alias("html"), host.alias("host")
    )
    key_schema = pages.select("page_id", "url").schema.toNullable()
    index_fn = partial(_index_cohorts, min_tokens, cohort_pages, cohort_bytes)
    cohorts = html_df.mapInArrow(
        index_fn, StructType.fromDDL(_COHORT_SCHEMA).add("rows", ArrayType(key_schema))
    )
    cohorts = stored(cohorts.withColumn("cohort", F.monotonically_increasing_id()))

    # Use the stored text size as the per-pass shuffle budget; the final step shuffles it anyway.
    n_runs, text_bytes = cohorts.selectExpr("sum(n_runs)", "sum(length(lines))").first()
    counter = RunCounter.of(cohorts, n_runs or 0, text_bytes or 0)
    streams = cohorts.select(
        "cohort", "hosts", "versions", "n_blocks", "lines", "distances"
    )
    totals = counter.count(streams, lambda cohort: _read_runs(min_tokens, cohort)[1])

    cogrouped = cohorts.groupBy("cohort").cogroup(totals.groupBy("cohort"))
    schema = StructType([*key_schema]).add("text", "string")
    return cogrouped.applyInArrow(
        lambda x, y: _extract_cohort(min_tokens, counter, x, y), schema
    )


@dataclass(frozen=True)
class _Page:
    """A parsed page. ``candidates`` holds the indices of blocks that pass the markup filters."""

    elements: list[Element]
    blocks: list[Block]
    candidates: list[int]
    article: Element | None

    @classmethod
    def of(cls, html: str, paths: dict[tuple, int]) -> "_Page":
        elements, blocks = parse_page(html, paths)
        in_content = _collect_subtrees(
            elements, {x for x in elements if x.role in ("article", "main")}
        )
        headers = {x for x in elements if x.role == "header"}
        boilerplate = {
            x for x in elements if x.role == "furniture"
        } | headers - in_content
        excluded = _collect_subtrees(elements, boilerplate)
        # Treat a nested article as a user comment on the enclosing article.
        articles = [x for x in elements if x.role == "article"]
        in_article = _collect_subtrees(elements, set(articles))
        suspects = {x for x in elements if x.role == "suspect"}
        suspects |= {x for x in articles if x.parent in in_article}
        in_suspect = _collect_subtrees(elements, suspects)

        headlines = [x for x in elements if x.tag == "h1" and x not in excluded]
        headline = min(
            headlines,
            key=lambda x: (x not in in_content, x in in_suspect),
            default=None,
        )
        main = next(
            (x for x in elements if x.role == "main" and x not in excluded), None
        )
        wrappers = {
            *_self_and_ancestors(headline),
            *_self_and_ancestors(main),
            *_frames(elements, blocks),
        }
        # Keep a suspect that wraps the article if it contains more text than lies outside all suspects.
        n_chars = _count_chars_by_element(
            elements, [block for block in blocks if block.element not in excluded]
        )
        non_suspect_chars = n_chars[None] - sum(
            n_chars[x] for x in suspects if x.parent not in in_suspect
        )
        suspects -= {x for x in wrappers if n_chars[x] > non_suspect_chars}

        excluded, in_header = _collect_subtrees(
            elements, boilerplate | suspects
        ), _collect_subtrees(elements, headers)
        candidates = [
            i
            for i, block in enumerate(blocks)
            if block.element not in excluded
            and (block.element.tag in HEADING_TAGS or block.element not in in_header)
            and not _is_link_list(block, block.element in in_article)
        ]
        n_chars = _count_chars_by_element(elements, [blocks[i] for i in candidates])
        eligible = [
            x
            for x in articles
            if n_chars[x] and (x in wrappers or 4 * n_chars[x] > n_chars[None])
        ]
        article = max(eligible, key=lambda x: (x in wrappers, n_chars[x]), default=None)
        if scope := article or (main if n_chars[main] and main else None):
            in_scope = _collect_subtrees(elements, {scope} | {headline} & in_content)
            candidates = [i for i in candidates if blocks[i].element in in_scope]
        return cls(elements, blocks, candidates, article)

    def outline(self) -> list:
        """Return a JSON-serializable representation of the page, excluding block text."""
        indices = {x: i for i, x in enumerate(self.elements)}
        elements = [
            (x.tag, indices.get(x.parent), x.role, x.named, x.path)
            for x in self.elements
        ]
        blocks = [(indices[block.element], block.link_share) for block in self.blocks]
        return [elements, blocks, self.candidates, indices.get(self.article)]

    @classmethod
    def from_outline(cls, outline: list, texts: Iterator[str]) -> "_Page":
        """Rebuild a page from its outline, consuming one item of ``texts`` per block."""
        elements, blocks, candidates, article = outline
        by_index: dict[int, Element] = {}
        for i, (tag, parent, role, has_class, path) in enumerate(elements):
            by_index[i] = Element(tag, by_index.get(parent), role, has_class, path)
        blocks = [
            Block(next(texts), by_index[i], link_density) for i, link_density in blocks
        ]
        return cls([*by_index.values()], blocks, candidates, by_index.get(article))

    def main_text(self, page_counts: Sequence[int], n_pages: int) -> str:
        """Return the main text, given how many of the host's distinct pages contain each block."""
        candidates = [(self.blocks[i], page_counts[i]) for i in self.candidates]
        if not candidates:
            return ""
        # An article may appear on several pages, but on fewer than its surrounding template.
        prose_counts = [
            n for block, n in candidates if block.element.tag not in HEADING_TAGS
        ]
        n_copies = min(prose_counts or [n for _, n in candidates])
        unique_blocks = [block for block, n in candidates if n <= n_copies]
        unique_paths = {block.element.path for block in unique_blocks}
        min_pages, min_fraction = (
            _SITE_WIDE_ARTICLE_THRESHOLDS if self.article else _SITE_WIDE_THRESHOLDS
        )
        threshold = max(min_pages, min_fraction * n_pages, n_copies + 1)
        # A heading repeated site-wide is the site name, not the headline.
        titles = (
            x.element for x, n in candidates if x.element.tag == "h1" and n < threshold
        )
        headline = next(titles, None)
        container = self.article or self._container(unique_blocks, headline)
        in_scope = _collect_subtrees(self.elements, {container, headline})

        def looks_like_prose(element: Element) -> bool:
            is_plain = (
                self.article is not None and not element.named and element.tag != "div"
            )
            return (
                is_plain or element.path in unique_paths or element.tag in HEADING_TAGS
            )

        return " ".join(
            block.text
            for block, n in candidates
            if block.element in in_scope
            and (n <= n_copies or (n < threshold and looks_like_prose(block.element)))
        )

    def _container(
        self, unique_blocks: list[Block], headline: Element | None
    ) -> Element:
        """Find an unmarked article's container from the headline, or else the longest unique block."""
        prose = [
            block for block in unique_blocks if block.element.tag not in HEADING_TAGS
        ] or unique_blocks
        n_chars = _count_chars_by_element(self.elements, prose)
        longest = max(prose, key=lambda block: len(block.text)).element
        start, min_fraction = (
            (headline, 0.15) if headline else (longest.parent or longest, 0.6)
        )
        return next(
            x
            for x in _self_and_ancestors(start)
            if n_chars[x] >= min_fraction * n_chars[None]
        )


@dataclass(frozen=True)
class _Streams:
    """A cohort's tokens, grouped by block and by page.

    ``whole`` holds the token positions at which a full run of ``min_tokens`` tokens starts.
    """

    blocks: Words
    pages: Words
    block_offsets: np.ndarray
    whole: np.ndarray
    min_tokens: int

    @classmethod
    def of(
        cls, lines: bytes, n_blocks: np.ndarray, page_hosts: np.ndarray, min_tokens: int
    ) -> "_Streams":
        data = np.frombuffer(lines, np.uint8)
        blocks = Words.of(
            Texts(data, np.append(0, np.flatnonzero(data == ord("\n")) + 1))
        )
        block_offsets = sizes_to_offsets(n_blocks)
        page_offsets = blocks.offsets[block_offsets]
        # Salt the token hashes with the host so that tokens do not match across hosts.
        hashes = mix64(blocks.hashes ^ np.repeat(page_hosts, np.diff(page_offsets)))
        pages = replace(blocks, offsets=page_offsets, hashes=hashes)
        run_starts = np.flatnonzero(pages.remaining() >= min_tokens)
        return cls(blocks, pages, block_offsets, run_starts, min_tokens)

    def page_of_runs(self) -> np.ndarray:
        """Return each run's page index. A host counts as an extra run shared by all its pages."""
        counts = self.pages.counts
        return np.append(parent_indices(counts)[self.whole], np.arange(len(counts)))

    def spreads(self, n_pages: np.ndarray) -> list[np.ndarray]:
        """For each block of each page, return the page count of the runs covering most of it."""
        words = self.blocks
        start_counts = np.ones(len(words), np.int64)
        start_counts[self.whole] = n_pages
        max_counts = start_counts.copy()
        for shift in range(1, self.min_tokens):
            np.maximum(
                max_counts[shift:], start_counts[:-shift], out=max_counts[shift:]
            )

        sorted_counts = np.sort(
            parent_indices(words.counts).astype(np.int64) << 32 | max_counts
        )
        lower_tertile = (
            sorted_counts[words.offsets[:-1] + words.counts // 3] & 0xFFFFFFFF
        )
        return np.split(lower_tertile, self.block_offsets[1:-1])


def _index_cohorts(
    min_tokens: int,
    cohort_pages: int,
    cohort_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights = np.maximum(
            Texts.of(batch["html"]).sizes, max(cohort_bytes // cohort_pages, 1)
        )
        for row_slice in balanced_slices(weights, cohort_bytes):
            yield _index_cohort(min_tokens, batch[row_slice])


def _index_cohort(min_tokens: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Parse a cohort's pages, sort their suffixes and return the cohort as a single row."""
    unique_html, html_ids = Texts.of(rows["html"]).deduplicated()
    paths: dict[tuple, int] = {}
    parsed = [_Page.of(html, paths) for html in unique_html.to_strings()]
    hosts, host_ids = factorize(rows["host"].to_numpy().view(np.uint64))
    keys, row_to_page = factorize(host_ids.astype(np.int64) << 32 | html_ids)
    page_hosts = hosts[keys >> 32]
    pages = [parsed[html_id] for html_id in keys & 0xFFFFFFFF]

    # Pages on a host that differ only in filtered-out blocks share a version hash and count once.
    contents = ([page.blocks[i].text for i in page.candidates] for page in pages)
    versions = np.array(
        [digest(x) or 1 for x in zip(page_hosts.tolist(), contents)], np.uint64
    )

    blocks = (block for page in pages for block in page.blocks)
    lines = "".join(
        f"\x00{block.element.path} {block.text}\n" for block in blocks
    ).encode()
    n_blocks = np.array([len(page.blocks) for page in pages], np.int64)
    streams = _Streams.of(lines, n_blocks, page_hosts, min_tokens)

    # Suffixes with the same leading tokens share a rank and form one suffix array interval.
    ranks = suffix_ranks(
        streams.pages.hashes, streams.pages.remaining(), depth=min_tokens
    )
    interval_ids = np.append(ranks[streams.whole], len(ranks) + (keys >> 32))
    run_idx = np.arange(len(interval_ids))
    first_idx = np.full(len(ranks) + len(hosts), len(interval_ids))
    np.minimum.at(first_idx, interval_ids, run_idx)

    array_columns = {
        "hosts": page_hosts.view(np.int64),
        "versions": versions.view(np.int64),
        "n_blocks": n_blocks,
        "page_of": row_to_page,
    }
    binary_columns = {
        "lines": lines,
        "distances": (run_idx - first_idx[interval_ids]).astype("<i4"),
        "outlines": json.dumps([page.outline() for page in pages]).encode(),
    }
    cohort = {
        name: list_array(values, [0, len(values)])
        for name, values in array_columns.items()
    }
    cohort |= {
        name: [zstandard.compress(data)] for name, data in binary_columns.items()
    }
    cohort["n_runs"] = [len(distinct(interval_ids << 32 | streams.page_of_runs()))]
    cohort["rows"] = list_array(
        rows.select(["page_id", "url"]).to_struct_array(), [0, len(rows)]
    )
    return pa.record_batch(cohort)


def _decompress_column(cohort: pa.RecordBatch | pa.Table, column: str) -> bytes:
    return zstandard.decompress(cohort[column][0].as_buffer())


def _read_runs(
    min_tokens: int, cohort: pa.RecordBatch | pa.Table
) -> tuple[_Streams, Runs]:
    """Load a stored cohort's token streams and its runs, grouped by suffix array interval."""
    page_hosts = flatten_hashes(cohort["hosts"])
    n_blocks = cohort["n_blocks"][0].values.to_numpy()
    streams = _Streams.of(
        _decompress_column(cohort, "lines"), n_blocks, page_hosts, min_tokens
    )
    hashes = np.append(streams.pages.shingles(min_tokens)[streams.whole], page_hosts)
    first_idx = np.arange(len(hashes)) - np.frombuffer(
        _decompress_column(cohort, "distances"), "<i4"
    )
    return streams, Runs(
        hashes, first_idx, streams.page_of_runs(), flatten_hashes(cohort["versions"])
    )


def _extract_cohort(
    min_tokens: int, counter: RunCounter, cohort: pa.Table, totals: pa.Table
) -> pa.Table:
    streams, runs = _read_runs(min_tokens, cohort)
    pages_per_run, pages_per_host = np.split(
        counter.pages_with(runs, totals), [len(streams.whole)]
    )
    texts = (line[:-1].partition(" ")[2] for line in streams.blocks.texts.to_strings())
    pages = (
        _Page.from_outline(x, texts)
        for x in json.loads(_decompress_column(cohort, "outlines"))
    )
    page_stats = zip(pages, streams.spreads(pages_per_run), pages_per_host.tolist())
    text = pa.array(
        [page.main_text(x.tolist(), n) for page, x, n in page_stats], pa.string()
    )
    rows = pa.Table.from_struct_array(cohort["rows"][0].values)
    return rows.append_column("text", text.take(cohort["page_of"][0].values))


def _is_link_list(block: Block, in_article: bool) -> bool:
    if in_article or block.element.tag in ("p", "h1"):
        return block.link_share > 0.9 and block.element.tag in ("li", "div")
    return block.link_share > 0.6


def _frames(elements: list[Element], blocks: list[Block]) -> list[Element]:
    """Return elements that wrap every block, such as a page-wide form. Requires 3+ blocks."""
    n_chars = _count_chars_by_element(elements, blocks)
    return (
        [x for x in elements if n_chars[x] == n_chars[None]] if len(blocks) > 2 else []
    )


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield an element and its ancestors, innermost first."""
    while element:
        yield element
        element = element.parent


def _collect_subtrees(
    elements: list[Element], roots: set[Element | None]
) -> set[Element]:
    """Return the given root elements and all their descendants."""
    collected = roots - {None}
    for element in elements if collected else ():
        if element.parent in collected:
            collected.add(element)
    return collected


def _count_chars_by_element(
    elements: list[Element], blocks: list[Block]
) -> Counter[Element | None]:
    """Count the characters of ``blocks`` in each element's subtree. Key ``None`` holds the total."""
    n_chars: Counter[Element | None] = Counter()
    for block in blocks:
        n_chars[block.element] += len(block.text)
    for element in reversed(elements):
        n_chars[element.parent] += n_chars[element]
    return n_chars
