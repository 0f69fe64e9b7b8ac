"""Main texts of pages that the test makes up, in several layouts."""

import re
import time
from html import unescape

import pytest

from clickwise.llm import html_text

from ..conftest import table_dir
from .odd_rows import prose

PARTS = ["A headline &amp; more", prose(1, 90), "Short.", prose(2, 60) + " <b>bold</b>ly <i>said</i>&nbsp;so", "Caf&eacute; &#8364;5", prose(3, 70)]
ARTICLE = f"<h1>{PARTS[0]}</h1>" + "".join(f"<p>{p}" for p in PARTS[1:])
TEXT = " ".join(unescape(re.sub("<.*?>", "", " ".join(PARTS))).split())
AROUND = {
    "menu": "<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>",
    "header": f"<header><div>{prose(4, 30)}</div></header>",
    "advert": f"<div class='ad'>{prose(5, 40)}</div>",
    "sidebar": f"<div id=sideBar><p>{prose(6, 40)}</p></div>",
    "notice": f"<div class='cookie-notice'>{prose(7, 50)} <button>OK</button></div>",
    "form": f"<form><p>{prose(8, 30)}</p><input name=q></form>",
    "script": "<script>if (a < b) document.write('<p>no</p>')</script><style>p{color:red}</style><!-- <p>hidden</p> -->",
}
BELOW = f"<section class=comments><h2>Comments</h2><div><p>{prose(9, 80)}</div></section><footer>&copy; us</footer>"
LAYOUTS = {
    "article": f"<article>{ARTICLE}</article>",
    "main": f"<main><div><div>{ARTICLE}</div></div></main>",
    "plain div": f"<div class='page has-sidebar'><div class=text>{ARTICLE}</div></div>",
    "headline above": f"<div><h1>{PARTS[0]}</h1><div>{ARTICLE.split('</h1>')[1]}</div></div>",
    "header of the article": f"<article><header><h1>{PARTS[0]}</h1></header>{ARTICLE.split('</h1>')[1]}</article>",
    "advert inside": f"<article>{ARTICLE}<div class=advert>{prose(5, 30)}</div></article>",
}


@pytest.mark.parametrize("layout", sorted(LAYOUTS))
def test_only_the_article_is_left(layout):
    page = f"<!DOCTYPE html><html><head><title>T</title></head><body>{''.join(AROUND.values())}{LAYOUTS[layout]}{BELOW}</body></html>"
    assert html_text.main_text(page) == TEXT
    for around in AROUND.values():
        assert html_text.main_text(around + LAYOUTS[layout]) == TEXT


def test_pages_of_the_given_tables(spark):
    pages = spark.read.parquet(f"{table_dir('sf0.001')}/pages.parquet")
    for row in html_text.extract_text(pages).collect():
        article = row["html"].split("<article>")[1].split("</article>")[0]
        lines = re.split("</?(?:p|h1|br)>", article)
        wanted = " ".join(" ".join(unescape(re.sub("</?b>", "", x)) for x in lines).split())
        assert (row["text"], row["n_chars"]) == (wanted, len(wanted))


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (2, ""), (3, "just text"), (4, "<nav>menu</nav>"), (5, "<p>a<p>b</div></p>c &lt;x&gt;"), (6, "a <b")]
    found = html_text.extract_text(spark.createDataFrame([(*r, "mine") for r in rows], "page_id long, html string, text string"))
    assert [(r["page_id"], r["text"], r["n_chars"]) for r in found.orderBy("page_id").collect()] == [
        (1, "", 0), (2, "", 0), (2, "", 0), (3, "just text", 9), (4, "", 0), (5, "a b c <x>", 9), (6, "a", 1)
    ]
    assert found.limit(0).count() == 0


@pytest.mark.parametrize("piece", ["<!--", "<a ", "<a b='", "</", "<?", "<![CDATA[", "<div>x", "<p>x</p></p>", "<li>x", "<div><h1>x", "&"])
def test_broken_markup_takes_time_in_proportion(piece):
    start = time.time()
    html_text.main_text(piece * 20_000)
    assert time.time() - start < 10
