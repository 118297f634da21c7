"""Tests for main text extraction. All pages, including ads, comments and malformed markup, are synthetic."""

import html
import re
import time

import pytest

from salesprep.llm import queries
from salesprep.llm.extraction import extract_main_text
from salesprep.llm.html_layout import parse_layout
from salesprep.sources.inline import inline_table
from tests.llm.corpus import VERY_LONG_TEXT, by_id, read_rows, with_conflicting_columns

FULL_PAGE = """<!DOCTYPE html><HTML><head><title>Tab</title><style>p > a {}</style></head>
<body class="has-sidebar"><header><h1>Site</h1></header><ul class="top-menu"><li>Home<li>About</ul>
<div id="cookie-notice">We use cookies.</div><main><article class="post post-17 tag-ads">
<header><h1>Fish &amp; chips</h1></header><p title="a > b">One   <b>bo</b>ld\n line<!-- <p>no -->.
<div class="ad"><p>Buy!</div><script>if (a < b) write("</p>")</script>
<p>See <a href=/x/>this</a><button>Share</button>.<ul><li>Salt<li>Vinegar</ul><p hidden>Secret
<section class="comments"><article><p>First!</article></section></article></main>
<aside>Related</aside><form><label>Mail</label><input></form><footer>&copy; Site"""


def main_text(page):
    layout = parse_layout(page)
    return layout.text_in(layout.best())


def make_obfuscated_page(class_suffix, article, comments):
    return f'<div class="k{class_suffix} zone"><p>{article}</div><div class="xq"><p>{comments}</div>'


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (FULL_PAGE, "Fish & chips\nOne bold line.\nSee this.\nSalt\nVinegar"),
        ("plain &lt;b&gt; 1 < 2 &#233;&#x1F370;&amp;amp;", "plain <b> 1 < 2 é🍰&amp;"),
        ("<p><b>a<br><p>b</i></div></p>c<p cut='off", "a\nb\nc"),
        (
            "<table><tr><td class=nav>Home<td><p>Story<p>End<tr><td class=footer>Bye",
            "Story\nEnd",
        ),
        (
            "<form><nav>Home</nav><article>Inside a form</article></form>",
            "Inside a form",
        ),
        ("<nav>Home</nav><footer><div class=content>Bye</div></footer><script>x", ""),
        ("<div><a href=a>A long list of links</a></div><div>Text</div>", "Text"),
        (
            "<p class=ad>Buy<br>now</p><template><p>x</template><svg/><h2 id=related>Kept",
            "Kept",
        ),
        ("", ""),
    ],
)
def test_extracts_main_text_from_single_page(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "unit", ["<div class=a>x", "<a b='", "<!--", "<", "<b><p></i>", "<li><ul>"]
)
def test_pathological_markup_parses_in_linear_time(unit):
    def measure_cpu_time(repeats):
        start = time.process_time()
        main_text(unit * repeats)
        return time.process_time() - start

    assert measure_cpu_time(40_000) < 40 * measure_cpu_time(4000) + 0.5


def test_host_template_selects_article_over_longer_comments(spark, any_size):
    pages = [
        make_obfuscated_page(n, f"A long enough article {n}", "Nice") for n in range(8)
    ]
    pages += [f"<section>Second template {n}</section>" for n in range(4)]
    pages += [
        make_obfuscated_page(99, "Short", "A discussion that goes on and on"),
        "<td>Third template",
    ]
    data = [
        (n, f"https://user@Site.example:80/{n}", page) for n, page in enumerate(pages)
    ]
    data.append((99, "https://other.example/", pages[12]))

    pages_df = inline_table(spark, data, "page_id long, url string, html string")
    texts = [row.text for row in by_id(extract_main_text(pages_df), "page_id")]

    assert texts[7:9] == ["A long enough article 7", "Second template 0"]
    assert texts[12:] == ["Short", "Third template", "A discussion that goes on and on"]


def test_extracts_full_article_split_across_sibling_elements(spark):
    split_page = (
        "<div><div class=content>Start</div><div class=ad>Buy!</div>"
        "<div class=content><p>The longest part<p>of the three<nav>Next</nav></div>"
        "<div class=content hidden>Secret</div><div class=content><a href=x>End</a></div></div>"
        "<div id=comments><div class=content>First!</div></div>"
    )
    pages = ["<div><div class=content>All in one</div></div>"] * 8 + [split_page]
    pages_by_url = {
        "//named.example": pages,
        "//opaque.example": [page.replace("=content", "=zone") for page in pages],
        "//form.example": ["<form>" + page.replace("div", "article") for page in pages],
        None: pages,
    }
    data = [
        (n, url, page)
        for url, host_pages in pages_by_url.items()
        for n, page in enumerate(host_pages)
    ]
    pages_df = inline_table(spark, data, "page_id long, url string, html string")

    texts = {
        row.url: row.text
        for row in extract_main_text(pages_df).filter("page_id = 8").collect()
    }

    assert texts == dict.fromkeys(
        pages_by_url, "Start\nThe longest part\nof the three\nEnd"
    )


def test_handles_nulls_duplicates_long_pages_and_conflicting_columns(spark):
    long_page = "<article><p>" + VERY_LONG_TEXT.replace("\n", "<p>")
    data = [
        (0, None, "<p>a"),
        (0, None, "<p>a"),
        (1, "x", None),
        (2, "//h", ""),
        (3, "//h", long_page),
    ]
    pages_df = inline_table(spark, data, "page_id long, url string, html string")

    rows = by_id(
        extract_main_text(with_conflicting_columns(pages_df, "host", "paths", "text")),
        "page_id",
    )

    assert [row.text for row in rows] == ["a", "a", "", "", VERY_LONG_TEXT]
    assert {(row.host, row.paths) for row in rows} == {("mine", "mine")}


def test_query_extracts_text_blocks_from_article_elements(spark, sample):
    def build_expected_row(page):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>.*</article>", page["html"])[0]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        return page["page_id"], page["url"], text, len(text)

    result_df = queries.extract_articles(spark, str(sample)).drop("content_path")
    assert by_id(result_df, "page_id") == sorted(
        map(build_expected_row, read_rows(sample, "pages"))
    )
