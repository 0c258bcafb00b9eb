import os

import pytest

from feedframe.llm.main_text import main_text, main_text_report, with_main_text

LONG = "This sentence is long enough to be part of an article, and it says next to nothing."
#: A page made up for the tests; everything outside the two sentences and the title is to be left out.
PAGE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body class="has-sidebar">
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
<div class="cookie-notice">{LONG}</div><div id="ad">{LONG}</div><!-- {LONG} -->
<article><header><h1>Title &amp;
  more</h1></header><p>{LONG}<p>Short.<script>var t = "</p>";</script><form>{LONG}<input></form><p>{LONG}</p>
<aside>{LONG}</aside></article><section class="comments"><article>{LONG}</article></section><footer>&copy; {LONG}</footer>"""


def test_only_the_article_is_left():
    assert main_text(PAGE) == f"Title & more\n{LONG}\nShort.\n{LONG}"


def test_text_density_decides_where_no_element_is_named():
    links = "".join(f"<li><a href='/{i}'>Page {i}</a>" for i in range(9))
    blocks = f"<h2>Heading</h2><div><p>{LONG}</div><div><p>Tiny.</div><div><p>{LONG} {LONG}</div>"
    page = f"<div><ul>{links}</ul></div><div>{blocks}</div><div><a href='/x'>Imprint</a> <a href='/y'>Contact</a></div>"
    assert main_text(page) == f"Heading\n{LONG}\nTiny.\n{LONG} {LONG}"


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain text", "plain text"), ("<p>a&nbsp;&nbsp;b<br>c</p>", "a b c"), ("<nav>menu</nav>", ""),
    ("<p>cut off</p><p class='x", "cut off"), ("<![odd mark]><p>kept", "kept"), ("<p>1 < 2 &lt;b&gt; &#x4e2d;", "1 < 2 <b> 中"),
    ("</div></p></x><p>unopened", "unopened"), ("<div>" * 3000 + "deep", "deep")])
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_every_row_is_kept_with_its_columns(spark):
    rows = [(1, PAGE, "x"), (1, PAGE, "x"), (None, None, None), (2, "<p>" + "word " * 200_000, "y")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, MAIN_TEXT string")
    got = with_main_text(pages)
    assert got.columns == ["page_id", "html", "main_text"]
    assert sorted(len(r.main_text) for r in got.collect()) == [0, len(main_text(PAGE)), len(main_text(PAGE)), 999_999]
    assert with_main_text(pages.limit(0)).count() == 0


def test_report_on_stored_pages(spark, scratch):
    rows = [(1, "u", PAGE), (2, None, None)]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(os.path.join(scratch, "pages.parquet"))
    got = {tuple(r) for r in main_text_report(spark, scratch).collect()}
    assert got == {(1, "u", main_text(PAGE), len(main_text(PAGE))), (2, None, "", 0)}
