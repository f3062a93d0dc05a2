"""Main text of made-up web pages in several layouts."""

import numpy as np
import pytest
from made_up import prose

from courtside.llm import html_text

TITLE = "A made-up headline"
BLOCKS = [TITLE, prose(1, 60), "Short.", prose(2, 90), "Tom & Jerry <3 été", prose(3, 40)]
ARTICLE = f"<h1>{TITLE}</h1><p>{BLOCKS[1]}</p><p>Short.</p>\n<p>{BLOCKS[3]}</p><p>Tom &amp; Jerry\n &lt;3 &eacute;t&#233;</p><p>{BLOCKS[5]}</p>"
MENU = "<ul>" + "".join(f'<li><a href="/{k}">Item {k}</a></li>' for k in range(7)) + "</ul>"
FORM = "<form><p>Get our letter, it is free and comes each week.</p><input name=m><button>Send</button></form>"
SAID = f"<p>{prose(7, 80)}</p>"

PAGES = {
    "article element": f"<nav>{MENU}</nav><article>{ARTICLE}</article><footer>{prose(8, 30)}</footer>",
    "named blocks": f'<div id="cookie-notice"><p>{prose(9, 40)}</p></div><header><h2>Site</h2>{MENU}</header><div class="wrap"><div class="post">{ARTICLE}</div>'
    f'<div class="sideBar"><p>{prose(4, 50)}</p></div></div><section class="comments"><h2>Comments</h2>{SAID}{SAID}</section>',
    "no names": f"<div>{MENU}</div><div><div>{ARTICLE}</div></div><div>{MENU}</div><div><a href=/>Home</a> 2024</div>",
    "flat": f"{MENU}{ARTICLE}{MENU}",
    "headline outside": f"<div>{MENU}</div><div>{ARTICLE[:ARTICLE.index('</h1>') + 5]}<div>{ARTICLE[ARTICLE.index('</h1>') + 5:]}</div></div><div>{MENU}</div>",
    "table": f"<table><tr><td>{MENU}<td><div>{ARTICLE}</div></table>",
    "in a form": f'<form action="/" class="page-with-sidebar"><div class="menu">{MENU}</div><main><article>{ARTICLE}</article></main>{FORM}</form>',
    "inside the article": f'<main><article><header>{ARTICLE[:ARTICLE.index("</h1>") + 5]}</header>{ARTICLE[ARTICLE.index("</h1>") + 5:]}'
    f'<div class="ad"><p>{prose(5, 30)}</p></div><aside>{SAID}</aside>{FORM}<div hidden>{SAID}</div></article><article class="comment-body">{SAID}</article></main>',
    "teasers": f"<main><article>{ARTICLE}</article></main><div>" + "".join(f"<article><a href=/{k}>Read on {k}</a></article>" for k in range(5)) + "</div>",
}


@pytest.mark.parametrize("name", PAGES)
def test_article_is_found_in_each_layout(name):
    page = f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><script>var a = '<p>no</p>';</script>{PAGES[name]}</body></html>"
    assert html_text.main_text(page).split("\n\n") == BLOCKS


def test_broken_and_odd_pages():
    assert html_text.main_text("<article><h1>One<p><b>Two<br>three<p>Four &am") == "One\n\nTwo three\n\nFour &am"
    assert html_text.main_text("only text") == "only text"
    for page in (None, "", "   ", "<p>", "<script>x", "<nav>Menu</nav>", "<!-- x -->", "</div></p>"):
        assert html_text.main_text(page) == ""
    deep = "<div>" * 5000 + "inner" + "</div>" * 5000
    assert html_text.main_text(deep) == "inner"
    paragraphs = [prose(k, 50) for k in range(3000)]
    assert html_text.main_text("<article>" + "".join(f"<p>{p}</p>" for p in paragraphs)).split("\n\n") == paragraphs


def test_threshold_parts_two_clusters():
    assert html_text.threshold(np.array([0.1, 5.0, 0.2, 5.5, 0.0])) == 5.0
    assert html_text.threshold(np.array([2.0, 2.1])) == 2.0


def test_rows_keep_their_columns(spark, tmp_path):
    pages = [(1, "u", PAGES["flat"], "x"), (1, "u", PAGES["flat"], "x"), (2, None, None, None), (None, "v", "", "y")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, lines string")
    rows = html_text.with_main_text(df).collect()
    assert sorted(map(tuple, (r[:4] for r in rows)), key=str) == sorted(pages, key=str)
    assert sorted(r["text"] for r in rows) == ["", "", *["\n\n".join(BLOCKS)] * 2]
    assert html_text.with_main_text(df.limit(0)).count() == 0
    df.write.parquet(f"{tmp_path}/pages.parquet")
    for row in html_text.page_texts(spark, str(tmp_path)).collect():
        assert row["n_chars"] == len(row["text"])
