"""Article text of small pages whose answer is plain to see."""

from __future__ import annotations

import time

import pytest

from lumenflow.llm.html_text import extract_main_text, main_text

CHROME = ("<nav><a href=/a>Home</a> <a href=/b>News</a></nav><div class='cookie-notice'>We use cookies, you see.</div>"
          "<!-- <p>not shown</p> --><script>var t='</p><p>';</script><aside>Read this too</aside>")
BODY = "<h1>A title</h1><p>First &amp; longest paragraph\n of   the page, with text.<p>Second one.</p>"
TEXT = "A title\nFirst & longest paragraph of the page, with text.\nSecond one."


@pytest.mark.parametrize("page", [
    f"<html><head><title>T</title></head><body>{CHROME}<article>{BODY}</article><footer>(c) us</footer></body></html>",
    f"<body>{CHROME}<article><div class=ad>Buy!</div>{BODY}<form><input value=x>Send</form></article>",
    f"<body>{CHROME}<div id=text>{BODY}</div><div><a href=1>One</a><a href=2>Two</a></div><div class=footer>x</div>",
    f"{CHROME}<article>{BODY}<section id=comments><p>Great article, thanks a lot for it!</p></section></article>",
])
def test_article_is_found_without_the_rest(page):
    assert main_text(page) == TEXT


@pytest.mark.parametrize("start", ["<div class='content-sidebar-wrap'>", "<div class='page has-sidebar'>", "<form id='aspnetForm' action=/>",
                                   "<article class='post comments-open'>", "<div class=with-ads><section id='share-wide'>"])
def test_article_inside_parts_that_mention_chrome(start):
    rest = "<div class='sidebar-left'>Most read</div><form>Name <input> <button>Send</button></form><div class='comments area'><p>Nice!</p></div>"
    assert main_text(f"<body>{CHROME}{start}<div>{BODY}</div>{rest}</body>") == TEXT
    assert main_text("<form>Name <input> Password <input type=password></form>") == ""


def test_article_in_two_elements_stays_whole():
    more = "<p>The third paragraph stands in an element of its own.</p><p>So does the fourth.</p>"
    assert main_text(f"<body>{CHROME}<article>{BODY}</article><article>{more}</article><footer>(c) us</footer>") == (
        f"{TEXT}\nThe third paragraph stands in an element of its own.\nSo does the fourth.")


@pytest.mark.parametrize(("page", "text"), [
    ("", ""), ("<", "<"), ("<p", ""), ("plain", "plain"), ("<nav>x</nav>", ""), ("a &lt;b&gt; &#233;&nbsp;c", "a <b> é c"),
    ("<article><p>o<b>n</b>e<br>two</article>", "one two"), ("<article>cut &am", "cut &am"),
    ("</div></p><article>x<ul><li>1<li>2</ul>y", "x\n1\n2\ny"), ("<p title='a>b'>t</p>", "t"),
])
def test_broken_and_small_pages(page, text):
    assert main_text(page) == text


def test_deep_and_long_pages():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    started = time.process_time()
    assert main_text("<div>" * 50_000 + "deep" + "</section>" * 50_000 + "<a><p>" * 50_000).startswith("deep")
    assert time.process_time() - started < 20
    assert len(main_text("<article>" + "<p>one two</p>" * 50_000)) == 8 * 50_000 - 1


def test_rows_of_a_table(spark):
    pages = spark.createDataFrame([(1, "u", None, "t"), (2, None, f"<article>{BODY}</article>", "t"), (2, None, "", "t")],
                                  "page_id long, url string, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert [tuple(r) for r in found.collect()] == [(1, "u", "", 0), (2, None, TEXT, len(TEXT)), (2, None, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
