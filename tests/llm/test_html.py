"""Main text of made-up web pages."""

import time

import pytest

from arenaloom.llm.html import extract, main_text

LONG = "A paragraph with quite a lot of words, as the text of an article has them. " * 3


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("<p>", ""),
        ("<nav>Home</nav><article><h1>T &amp; U</h1><p>One\n  <b>two</b>three<br>four<p>Five</article><footer>F</footer>", "T & U\nOne twothree four\nFive"),
        ("<article><p>Cut off &am", "Cut off &am"),
        ("<article><header><h1>Title</h1></header><p>Text</p><div class='comments'><p>Reader</p></div></article>", "Title\nText"),
        ("<main><script>a<b</script><style>p{}</style><form><p>Name</p></form><p>Text</p></main><aside>Side</aside>", "Text"),
    ],
)
def test_marked_article(page, text):
    assert main_text(page) == text


def test_ratio_finds_an_unmarked_article():
    links = "".join(f"<li><a href='/{i}'>Link {i}</a></li>" for i in range(12))
    page = f"<body><div><ul>{links}</ul></div><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div><div><ul>{links}</ul></div></body>"
    assert main_text(page) == "\n".join([LONG.strip(), "Short.", LONG.strip()])


@pytest.mark.parametrize(
    "other",
    ["<article><h3><a href='/x'>Read next</a></h3></article>", f"<article class='comment'><p>{LONG}</p></article>"],
)
def test_other_articles_dont_replace_the_text(other):
    page = f"<body><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div><div>{other}</div></body>"
    assert main_text(page) == "\n".join([LONG.strip(), "Short.", LONG.strip()])


@pytest.mark.parametrize("tag", ["article", "article class='post category-social comments-open'", "div"])
def test_short_paragraphs_stay_beside_a_very_long_one(tag):
    short = [f"Paragraph {i} has some words." for i in range(12)]
    page = f"<body><{tag}>{''.join(f'<p>{p}</p>' for p in short)}<p>{LONG * 2}</p></{tag.split()[0]}></body>"
    assert main_text(page) == "\n".join([*short, (LONG * 2).strip()])


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p class='ad'>Advert<p>Text", "Text"),
        ("<ul><li class='ad'>Advert<li>One<li>Two</ul>", "One\nTwo"),
        ("<table><tr><td class='menu'>Menu<td>Text<tr><td>More</table>", "Text\nMore"),
        ("<dl><dt>Term<dd class='ad'>Advert<dt>Next</dl>", "Term\nNext"),
    ],
)
def test_elements_without_an_end_tag(page, text):
    assert main_text(f"<article>{page}</article>") == text


@pytest.mark.parametrize("name", ["page with-sidebar", "layout no-sidebar", "has-menu", "page-with-sidebar", "content_no_banner"])
def test_a_layout_is_not_what_it_has(name):
    assert main_text(f"<div class='{name}'><article><h1>Title</h1><p>Text</p></article></div>") == "Title\nText"


def test_links_beside_the_text_are_a_menu():
    links = "".join(f"<li><a href='/{i}'>Link {i}</a></li>" for i in range(5))
    assert main_text(f"<main><ul>{links}</ul><p>{LONG}</p><p>Short.</p></main>") == f"{LONG.strip()}\nShort."
    sources = f"<p>{LONG}</p><ul>{links}</ul>"
    assert main_text(f"<article>{sources}</article>").endswith("Link 3\nLink 4")


def test_a_short_article_beside_a_longer_line_of_rights():
    page = "<body><article><p>It rains.</p></article><div>© 2025 The very long name of a company. All rights reserved everywhere.</div></body>"
    assert main_text(page) == "It rains."


def test_time_grows_with_the_page():
    started = time.perf_counter()
    for tag in ("p", "div", "span", "li"):
        assert main_text(f"<article>{f'<{tag}>Some text</b>' * 20_000}</article>")
    assert time.perf_counter() - started < 20


def test_odd_rows(spark):
    rows = [(1, None, "u"), (1, None, "u"), (None, "<article>x</article>", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    assert sorted(map(str, extract(pages).collect())) == sorted(
        ["Row(page_id=1, text='')", "Row(page_id=1, text='')", "Row(page_id=None, text='x')"]
    )
    assert extract(pages.limit(0)).count() == 0
