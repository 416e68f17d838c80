"""Main text of small pages."""

import time

import pytest

from quantlake.llm.main_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body class="with-sidebar">
<nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- <p>note</p> --><div class="top ad">Buy this very long advert, which is longer than all of the article taken together, or nearly so.</div>
<article><h1>Title</h1><p><b>First  part<br>goes on.<p>Short.</p><aside><p>Sidebar</p></aside><p>A &lt;b&gt; &amp; caf&eacute;&#33;</p><ul><li>one</li></ul>
<div id='comments'><p>Reader comment</p><div>more</div></div><form><input name=q>Search</form></article><footer>&copy; site</footer></body></html>"""


def test_article_without_surroundings():
    assert main_text(PAGE) == "Title\nFirst part goes on.\nShort.\nA <b> & café!\none"


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<nav>Menu</nav>", ""), ("plain text", "plain text"), ("<p>a</p><p>b", "a\nb"),
    ("<article><p>cut of", "cut of"), ("<article><p>a &am", "a &am"), ("<article>x</article><footer>long text never clos", "x"),
    ("<script>if (a<b) x()", ""), ("a < b <p>c", "a < b\nc"), ("<main><article><p>a</p></article><article><p>b</p></article></main>", "a\nb"),
])
def test_odd_pages(page, text):
    assert main_text(page) == text


LONG = "A sentence of the article that is long enough to be told from a menu by its length."


@pytest.mark.parametrize("page", [
    f'<div class="layout has-sidebar"><p>{LONG}</p></div>', f'<div id="page-with-header"><article><p>{LONG}</p></article></div>',
    f"<form action=x><nav>Menu</nav><p>{LONG}</p></form>", f'<div class="header"><main><p>{LONG}</p></main></div>',
    f"<head><title>T</title><body><p>{LONG}</p>", f'<article><p class="notice">Note<p>{LONG}</article>', f'<div><p class="notice">Note<div>{LONG}</div></div>',
])
def test_wrappers_and_omitted_end_tags_keep_the_article(page):
    assert main_text(page) == LONG


def test_menus_in_plain_elements_are_not_main_text():
    menu = "".join(f"<div>Item {i}</div>" for i in range(9))
    assert main_text(f"<body>{menu}<div>{LONG}</div><div>Short.</div><div>{LONG}</div>{menu}</body>") == f"{LONG}\nShort.\n{LONG}"


def test_every_page_has_a_row(spark):
    long = "<article>" + "<p>word</p>" * 50_000 + "</article>"
    pages = spark.createDataFrame([(1, "u", None, "c"), (1, "u", None, "c"), (2, None, long, "c")], "page_id long, url string, html string, text string")
    got = extract_main_text(pages).collect()
    assert sorted(len(r.text) for r in got) == [0, 0, 249_999]
    assert extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    "<article><p title=it's>{0}</p></article>", '<article><p class=x">{0}</p></article>', '<article><p class="a > b">{0}</p></article>',
    "<article><header><p>{0}</p></header></article>", '<article><p>{0}</p></article><p class="never closed',
])
def test_untidy_tags_lose_nothing(page):
    assert main_text(page.format(LONG)) == LONG


def test_code_keeps_its_comments():
    assert main_text('<article><pre>x = 1 <span class="token comment"># one</span> more</pre></article>') == "x = 1 # one more"


@pytest.mark.parametrize("part", ["<x", "<!", '<a b="', "<p class='", "<b>", "= "])
def test_long_untidy_pages_take_linear_time(part):
    start = time.process_time()
    assert main_text(f"<article><p>{LONG}</p></article><div " + part * (1_000_000 // len(part))).startswith(LONG)
    assert time.process_time() - start < 10
