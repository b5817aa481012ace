"""Tests for main text extraction, using synthetic HTML pages."""

import os
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from html import unescape

import pytest

from pulsemart.llm import queries
from pulsemart.llm.html_extraction import extract_main_text
from tests.llm.support import create_documents_df, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "<html><head><title>Only a title</title></head></html>": "",
    "plain  text, 1 < 2 &amp; so on": "plain text, 1 < 2 & so on",
    "<p>un<b>br</b>oken&nbsp;&#233;&lt;p&gt;<br>next\n line<p>open": "unbroken é<p> next line open",
    '<script>var p="</p><p>no"</script><!-- <p>no</p> --><P title="a>b">yes</P><style>': "yes",
    "<header><h1>Site</h1></header><nav>Home</nav><main><h1>Title</h1><p>Body</p>"
    "<form>Name <input></form></main><aside>More</aside><footer>Legal": "Title Body",
    '<div class="has-sidebar"><article><header><h1>Title</h1></header><p>See <a href=x>this</a>.'
    '<div class="ad-slot">Buy</div><ul><li>one<li>two</ul><table><tr><td>a<td>b</table>'
    '<section id="comments"><article>First!</article></section><p hidden>No</p></article>'
    '<div class="cookieNotice">Accept</div>'
    "<article>Teaser</article>": "Title See this. one two a b",
    '<form><nav>Home</nav><div class="page with-comments"><p>One<p>Two</div></form>': "One Two",
    '<div class="ad">Buy</div><form><p>Name</form>': "",
    '<div id="masthead"><h1>Site</h1></div><div><h2>Title</h2><p>Story</div>': "Title Story",
    "<div>" * 5000 + "deep" + "</span></p>": "deep",
    f"<article><p>{generate_text(0, 100_000)}": generate_text(0, 100_000),
}


def run_extraction(spark, rows: list[tuple], **options) -> list[tuple]:
    pages_df = create_documents_df(spark, rows, ", html string").withColumnsRenamed(
        {"doc_id": "page_id", "text": "url", "words": "text"}
    )
    return collect_sorted_rows(extract_main_text(pages_df, **options))


def make_non_semantic_page(site_seed: int, paragraphs: list[str]) -> str:
    """Build a page without semantic markup, so its boilerplate is detectable only by repetition."""
    blocks = [
        generate_text(site_seed, 12),
        "Home",
        "About",
        *paragraphs[:2],
        generate_text(site_seed + 1, 25),
        *paragraphs[2:],
    ]
    blocks.append(f"{generate_text(site_seed + 2, 30)} {paragraphs[0][:9]}")
    return "".join(f"<div>{block}</div>" for block in blocks)


def measure_peak_disk_usage(spark, action: Callable[[], list]) -> tuple[list, int]:
    """Run an action and return its result and the peak bytes of its shuffle and checkpoint files."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    roots = [*disk_manager.localDirsString(), spark.conf.get("spark.checkpoint.dir")]

    def list_files() -> set[str]:
        return {
            f"{dirpath}/{name}"
            for root in roots
            for dirpath, _, names in os.walk(root)
            for name in names
        }

    def get_file_size(path: str) -> int:
        with suppress(FileNotFoundError):
            return os.path.getsize(path)
        return 0

    existing_files = list_files()
    peak_bytes = 0
    done = False
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while not done:
            done = bool(wait([future], timeout=0.05).done)
            peak_bytes = max(
                peak_bytes, sum(map(get_file_size, list_files() - existing_files))
            )
    return future.result(), peak_bytes


def test_extracts_article_from_single_page_using_markup_only(spark):
    rows = [
        (i, f"https://host{i}.example/", html)
        for i, html in enumerate(EXPECTED_TEXT_BY_HTML)
    ]
    assert run_extraction(spark, rows) == [
        (i, url, EXPECTED_TEXT_BY_HTML[html]) for i, url, html in rows
    ]


@pytest.mark.parametrize("cohort_bytes", [1 << 20, 25_000])
def test_removes_per_host_boilerplate_and_keeps_text_shared_across_hosts(
    spark, cohort_bytes
):
    rows, expected = [], []
    for page_id in range(120):
        site_seed, article_seed = 10 * (page_id % 2), 100 * (page_id // 2 + 1)
        paragraphs = [generate_text(article_seed + n, 30) for n in range(4)] + [
            generate_text(7, 20)
        ] * (page_id % 7 == 0)
        url = f"http://{'Site' if page_id % 3 else 'user@site'}{site_seed}.example:80/{page_id}"
        rows.append((page_id, url, make_non_semantic_page(site_seed, paragraphs)))
        expected.append((page_id, url, " ".join(paragraphs)))
    assert run_extraction(spark, rows, cohort_bytes=cohort_bytes) == expected


@pytest.mark.parametrize("cohort_pages", [3, 200])
def test_removes_infrequent_notice_regardless_of_cohort_size(spark, cohort_pages):
    notice = generate_text(999, 20)

    def make_page(seed: int, has_notice: bool, ad_seed: int = 0) -> str:
        notice_html = f'<div class="box">{notice}</div>' * has_notice
        return f'<div class="ad">{generate_text(ad_seed, 9)}</div><article><p>{generate_text(seed, 40)}</p>{notice_html}'

    rows = [(i, "http://a.example/", make_page(i, i < 102)) for i in range(100, 160)]
    expected = [(i, url, generate_text(i, 40)) for i, url, _ in rows]
    # On a second host, the notice appears only in duplicates of one page that differ in their ads.
    duplicates = [
        (i, "http://b.example/", make_page(100, True, ad_seed=i)) for i in range(9)
    ]
    expected += [
        (i, url, f"{generate_text(100, 40)} {notice}") for i, url, _ in duplicates
    ]
    assert_same_rows(
        run_extraction(spark, rows + duplicates, cohort_pages=cohort_pages), expected
    )


def test_counts_repeats_across_large_host_with_disk_usage_below_html_size(spark):
    rows, expected, url = [], [], "http://a.example/"
    for page_id in range(2000):
        # Each notice appears on only two pages, which are far apart in the input.
        article = generate_text(page_id, 1000)
        notice = generate_text(5000 + page_id % 1000, 20)
        rows.append(
            (page_id, url, f'<article><p>{article}</p><div class="box">{notice}</div>')
        )
        expected.append((page_id, url, article))
    actual, peak_bytes = measure_peak_disk_usage(
        spark, lambda: run_extraction(spark, rows)
    )
    assert actual == expected
    assert 0 < peak_bytes < sum(len(html) for _, _, html in rows)


def test_duplicates_across_cohorts_count_as_one_page(spark):
    quote = generate_text(999, 20)
    url = "http://a.example/"
    articles = [
        [generate_text(seed, 40), *[quote] * (seed < 2)]
        for seed in [0] * 40 + [*range(1, 6)]
    ]
    rows = [
        (i, url, "<div><p>" + "<p>".join(article)) for i, article in enumerate(articles)
    ]
    expected = [(i, url, " ".join(article)) for i, article in enumerate(articles)]
    rows += [(i, url, None) for i in range(100, 120)]
    expected += [(i, url, "") for i in range(100, 120)]
    assert_same_rows(run_extraction(spark, rows, cohort_pages=2), expected)


def test_duplicated_article_is_not_treated_as_boilerplate(spark):
    paragraphs = [generate_text(seed, 30) for seed in range(100, 104)]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    banner = f"<div>{generate_text(0, 20)}</div>"
    rows = [(i, "http://a.example/", f"{banner}<div>{body}</div>") for i in range(9)]
    rows += [rows[0], (None, *rows[0][1:]), (20, None, body)]
    other_row = (21, "http://a.example/", f"{banner}<div><p>Other news</p></div>")
    expected = [(i, url, " ".join(paragraphs)) for i, url, _ in rows] + [
        (*other_row[:2], "Other news")
    ]
    assert_same_rows(run_extraction(spark, [*rows, other_row]), expected)


def test_excludes_site_name_unlabeled_comments_and_link_lists(spark):
    def make_page(seed: int) -> str:
        links = "".join(
            f"<div><a href=x>{generate_text(seed + n, 6)}</a></div>" for n in (1, 2)
        )
        article = f"<div><h1>{generate_text(seed + 3, 5)}</h1><div><p>{generate_text(seed + 4, 60)}</p></div></div>"
        header = f"<div><h1>The Daily</h1><p>All the news of the day</p></div><div>{links}</div>"
        return f"{header}{article}<div><div><p>{generate_text(seed + 5, 90)}</p></div></div>"

    rows = [(seed, "http://a.example/", make_page(seed)) for seed in (10, 20, 30)]
    expected = [
        (i, url, f"{generate_text(i + 3, 5)} {generate_text(i + 4, 60)}")
        for i, url, _ in rows
    ]
    assert run_extraction(spark, rows) == expected


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []) == []


def test_query_returns_full_text_of_every_article(spark, large):
    expected = []
    for page_id, url, html in collect_sorted_rows(
        queries.read_table(spark, large, "pages")
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, large)) == expected
