"""Main text of pages: all pages here are made up for the tests."""

import pytest

from marketpulse.llm.main_text import extract_main_text, host_of, page_texts
from marketpulse.llm.page_text import best_container, read_page, text_under

PROSE = "The harbour was quiet that morning and the boats lay still."
SHELL = """<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><body class="no-sidebar"><header><h1>Site</h1>
<a href="/">home</a></header><nav><ul><li>Menu</ul></nav><div class="cookie-notice"><p>We use cookies on every one of our pages.</p></div>
{}<aside><p>Other readers liked these long stories about harbours.</p></aside><footer>&copy; Site</footer></body></html>"""


def text_of(page):
    read = read_page(page)
    return text_under(read, best_container(read).path)


@pytest.mark.parametrize("article,expected", [
    (f"<article><h1>A <i>quiet</i>\n port</h1><p>{PROSE}<p>Caf&eacute;&nbsp;&amp; <b>bar<br>open</article>",
     f"A quiet port\n{PROSE}\nCafé & bar open"),
    (f'<div id=w><div class="post-12 entry"><header><h2>Port</h2><p>by A. Writer</p></header><p>{PROSE}</p>'
     f'<div class="share-buttons">Share</div><ul><li>one<li>two</ul><form><input><p>Join us</p></form>'
     f'<section id="comments"><p>I liked this story about the harbour a lot.</p></section></div></div>', f"Port\n{PROSE}\none\ntwo"),
    (f'<main><p title="a > b">{PROSE}</p><script>var t="</p><p>no";</script><!-- <p>no</p> --><p hidden>no</p></main>', PROSE),
    (f"<table><tr><td><p>{PROSE}</p><p>{PROSE}</p></table>", f"{PROSE}\n{PROSE}"),
])
def test_article_without_page_furniture(article, expected):
    assert text_of(SHELL.format(article)) == expected


@pytest.mark.parametrize("page", ["<" * 99999, "<a " * 50000, "<b>" * 100000, "<div>" * 50000, "<p title=\"" + "a" * 99999, "<a '\"" * 3000 + ">"])
def test_broken_pages_end(page):
    text_of(page)


def test_pages_follow_their_host(spark):
    page = '<body><div class="story {}"><p>{}</p></div><div class="x"><p>{}</p></div></body>'
    usual = [page.format(i, PROSE * 5, "Short.") for i in range(9)]
    # On this page the text of the second container is the longer one.
    odd = page.format(77, PROSE, PROSE + " It rained.")
    rows = [(i, "https://www.News.example/a", h, "kept") for i, h in enumerate([*usual, odd])] + [(10, None, None, "kept"), (11, "x", "", "kept")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, paths string")
    got = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert len(got) == 12 and got[9].main_text == PROSE and got[0].main_text == PROSE * 5
    assert got[10].main_text == got[11].main_text == "" and got[3].paths == "kept"
    hosts = spark.createDataFrame([("//u@WWW.a.example:80/x",), ("http://b.example?q",), ("c/d",), (None,)], "u string")
    assert [r[0] for r in hosts.select(host_of(hosts.u)).collect()] == ["a.example", "b.example", "", ""]


def test_whole_table_and_empty_table(spark, sf_small, tmp_path):
    pages = spark.read.parquet(f"{sf_small}/pages.parquet")
    got = page_texts(spark, sf_small)
    assert got.count() == pages.count() and got.where("n_chars <> length(text) OR text = ''").count() == 0
    pages.limit(0).write.parquet(str(tmp_path / "pages.parquet"))
    assert page_texts(spark, str(tmp_path)).count() == 0
