"""Tests for HTML article extraction. All pages built here are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, prose, read, with_conflicting_columns
from tickmark.llm import queries
from tickmark.llm.html_extraction import Template, extract_article, extract_articles
from tickmark.llm.html_parsing import Page


def run_extraction(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return to_multiset(
        extract_articles(
            with_conflicting_columns(pages_df).withColumn("host", pages_df.url)
        )
    )


def make_unlabelled_page(page_id):
    """Return the HTML of a page without semantic markup, and its expected article text."""
    seeds = iter(range(100 * page_id, 100 * page_id + 100))
    title, *paragraphs = [
        prose(next(seeds), size) for size in [5] + [40] * (1 + page_id % 4)
    ]
    links = "".join(
        f"<li><a href=x>{prose(next(seeds), 6)}</a>" for _ in range(2 + page_id % 3)
    )
    comments = "".join(
        f"<div class=f><h4>{prose(next(seeds), 2)}</h4><div>{prose(next(seeds), 45)}</div></div>"
        for _ in range(page_id % 5)
    )
    body = "".join(
        f"<p>{text}</p>" for text in [*paragraphs, "Liked this? Tell a friend."]
    )
    source = f"""<div class=a>The Daily Example</div><div class=b>
        <div class=c{page_id}><h1>{title}</h1><div class=t>{body}<ul>{links}</ul></div></div>
        <div class=d>{prose(next(seeds), 9)}</div><div class=e>{comments}</div></div>
        <div class=g>{prose(0, 300)}</div>"""
    return source, " ".join([title, *paragraphs])


def test_template_removes_boilerplate_without_semantic_markup(spark, salted):
    pages = [
        (i, f"https://Example.org/{i}", *make_unlabelled_page(i)) for i in range(1, 31)
    ]
    assert run_extraction(spark, [page[:3] for page in pages]) == to_multiset(
        (*p[:2], p[3]) for p in pages
    )
    assert extract_article(Page(pages[0][2]), Template()) != pages[0][3]


def test_query_extracts_articles_from_sample_pages(spark, data_dir):
    def build_expected_row(page_id, url, source):
        article_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page_id, url, text, len(text)

    sf_dir = str(data_dir / "sf0.01")
    expected = [
        build_expected_row(*row)
        for row in read(sf_dir, "pages", "page_id", "url", "html")
    ]
    assert to_multiset(queries.page_articles(spark, sf_dir)) == to_multiset(expected)


def test_preserves_text_for_edge_case_rows_and_hosts_with_duplicate_pages(spark):
    text, long_text = prose(1, 50), prose(2, 100_000)
    cases = [
        (i, "http://copies.example/", f"<p>{text}<aside>{i}", text) for i in range(5)
    ]
    for i in range(10, 20):
        lines = [prose(i, 30), *["A line that many articles quote."] * (i % 2)]
        cases.append(
            (i, "//quotes.example", "<p>" + "<p>".join(lines), " ".join(lines))
        )
    cases += [
        cases[0],
        (None, None, None, ""),
        (6, "", "", ""),
        (7, None, long_text, long_text),
    ]
    cases += [(8, "not a url", "<nav>only a menu</nav>", "")] * 3
    assert run_extraction(spark, [case[:3] for case in cases]) == to_multiset(
        (*c[:2], c[3]) for c in cases
    )
    assert not run_extraction(spark, [])


def test_preserves_elements_found_only_in_duplicate_articles(spark, salted):
    elements = [
        "<blockquote>so true</blockquote>",
        "<h2>so true</h2>",
        "<ul><li>so<li>true</ul>",
    ]
    cases = []
    for host, element in enumerate(elements):
        for i in range(12):
            is_duplicate = i < 4
            seed = 0 if is_duplicate else i
            # The first host has exact duplicates; on the other hosts they differ by date.
            date = f"day {i if host else seed}"
            title = prose(seed, 5)
            body = prose(100 + seed, 60)
            share_prompt = "<div class=x>Tell a friend.</div>" * (i % 2)
            source = f"""<div class=a>The Example</div><div class=b>{prose(200 + i, 20)}</div>
                <article><h1>{title}</h1><p>{date}<p>{body}</p>{element * is_duplicate}{share_prompt}"""
            text = " ".join([title, date, body, *["so true"] * is_duplicate])
            cases.append((i, f"//{host}.example/{i}", source, text))
    assert run_extraction(spark, [case[:3] for case in cases]) == to_multiset(
        (*c[:2], c[3]) for c in cases
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a&amp;b &lt;p&gt; &#233;&#x41;&nbsp;&copy;</p>", "a&b <p> éA ©"),
        (
            "<p> un<b>bro</b>ken\n\t word<br>next<p>1 < 2</i></div>",
            "unbroken word next 1 < 2",
        ),
        ('<SCRIPT>"</p>"</Script><!-- <p>no --><p title="a>b">yes<style>p{}', "yes"),
        (
            "<p>one <span class=adSlot>buy</span> two<p hidden>no<p class=lead>3",
            "one two 3",
        ),
        (
            "<article><header><h1>Title</h1>by us</header><p>Text<footer>tags</footer>",
            "Title Text",
        ),
        (
            "<div class=has-sidebar><h1>Title</h1><p>Text<div id=sidebar>no</div>",
            "Title Text",
        ),
        (
            "<header><h1>Site</h1></header><main><article><h1><a href=x>Title</a></h1><p>Text"
            "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table><form>Sign up</form>"
            "</article><section id=comments><article><p>A far longer remark than the article",
            "Title Text one two a b c",
        ),
    ],
)
def test_extracts_article_from_single_page(source, text):
    assert extract_article(Page(source), Template()) == text


TAGS = [
    "p",
    "b",
    "a",
    "li",
    "td",
    "tr",
    "body",
    "h1",
    "header",
    "svg",
    "span class=ad",
    "script",
]
HTML_FRAGMENTS = [
    *"<>'\"=& x",
    "<!--",
    *[f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")],
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_normalizes_whitespace_for_arbitrary_markup(source):
    text = extract_article(Page(source), Template())
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece", ["<div>x", "</b>", "<a b='", "<", "<!--", "<script", "<p><b>", "9"]
)
def test_long_malformed_markup_takes_linear_time(piece):
    start_time = time.process_time()
    extract_article(Page("&#" + piece * 30_000), Template())
    assert time.process_time() - start_time < 10
