"""Tests for main text extraction from HTML. All pages, including malformed ones, are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import jobs
from duebook.llm.extraction import select_content_paths, with_main_text
from duebook.llm.outline import OutlineParser
from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_dict, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string, text int"
BOILERPLATE = "Furniture that is a good deal longer than the article itself. " * 3


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("just  text", "just text"),
        ("<p>a &amp; b&#33; &lt;p&gt;&nbsp;&amp;lt; 1 < 2", "a & b! <p> &lt; 1 < 2"),
        ("<P>un<B>broken</B>\n\t word<p>next<br>line</P>", "unbroken word\nnext\nline"),
        (
            "<title>t</title><script>x='</p><p>'</script><style>p{}</style><!-- <p>c -->a",
            "a",
        ),
        ("<p title='a > b'>a</p><script>never closed", "a"),
        (
            "<ul><li>one<li class=ad>x<li>two</ul><table><tr><td>a<td>b</table>",
            "one\ntwo\na\nb",
        ),
        ("<p class='cookieNotice'>x<p class='shadow css-4ad9'>a", "a"),
        ("<p hidden>x</p><p style='display: none'>x</p><p>a<button>x</button>", "a"),
        (
            f"<header><h1>Site</h1></header><nav>{BOILERPLATE}</nav><p>a</p><footer>{BOILERPLATE}",
            "a",
        ),
        (
            f"<article><header><h1>T</h1>by x</header>a<aside>{BOILERPLATE}</aside></article>",
            "T\na",
        ),
        (
            f"<article>a</article><div id=comments><article>{BOILERPLATE}</article></div>",
            "a",
        ),
        (f"<form><article>a</article>{BOILERPLATE}</form>", "a"),
        (
            f"<div class=content-sidebar><main>a</main><div class=sidebar>{BOILERPLATE}",
            "a",
        ),
        (
            "<div class='post has-sidebar'><h1>T</h1><div>a longer text</div>",
            "T\na longer text",
        ),
        (
            "<article><p><a href=x>a</a><li><a href=y>Home</a></li>text</article>",
            "a\ntext",
        ),
        (f"<nav>{BOILERPLATE}</nav><article></article>", ""),
        pytest.param("<div><b>" * 30_000 + "deep" + "</i>" * 30_000, "deep", id="deep"),
        pytest.param("a&#" + "9" * 5000 + ";", "a\ufffd", id="endless number"),
    ],
)
def test_extracts_main_text_from_single_page(markup, expected):
    assert OutlineParser(markup).text(()) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <p <a href= " <!-- <div> </div> <td> <tr> </p> <li> & /'.split()
        )
        | st.text(max_size=3)
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_lines(fragments):
    text = OutlineParser("".join(fragments)).text(())
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_host_content_paths_exclude_unlabelled_boilerplate_longer_than_article(spark):
    rng = random.Random(1)
    pages, expected = [], []
    for page_id in range(40):
        text = generate_prose(rng, 1 if page_id % 10 == 1 else 20)
        if page_id % 3:
            body = f'<div class="p post-{page_id}"><p>{text}</p></div><div class=z>{BOILERPLATE}</div>'
        else:
            body = f"<table><tr><td>Links</td><td>{text}</td></table>"
        pages.append((page_id, f"https://A.example/{page_id}", body))
        expected.append((page_id, text))
    assert BOILERPLATE.strip() in OutlineParser(pages[1][2]).text(())

    long_text = generate_prose(rng, 20_000)
    edge_cases = [
        (None, None, None),
        (40, "x://b.example", ""),
        *[(41, None, f"<p>{long_text}")] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, pages + edge_cases, PAGES_SCHEMA)
    )
    result_df = with_main_text(pages_df)
    assert result_df.columns == pages_df.columns
    expected += [(None, ""), (40, ""), *[(41, long_text)] * 2]
    assert_same_rows(collect_rows(result_df, "page_id", "text"), expected)
    assert [len(row.paths) for row in select_content_paths(pages_df).collect()] == [2]


def test_corpus_articles_are_extracted_in_full(spark, sample_dir):
    html_by_page = collect_dict(
        jobs.read_corpus_table(spark, sample_dir, "pages"), "page_id", "html"
    )
    actual = jobs.page_texts(spark, sample_dir).collect()
    assert len(actual) == len(html_by_page)
    for page_id, _, text, size in actual:
        article = re.search("(?s)<article>(.*)</article>", html_by_page[page_id])[
            1
        ].replace("<b>", "")
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        assert text == "\n".join(filter(None, blocks)) and size == len(text)


def test_empty_input_returns_no_rows(spark):
    assert with_main_text(create_df(spark, [], PAGES_SCHEMA)).collect() == []
