"""Main text of web pages: small made-up pages, broken ones among them, and the stored ones."""

import re
from html import unescape

import pytest

from eventlens.llm.web_pages import article_text, extract_pages

FIRST = "The river rose slowly, and by noon, the lower fields were under water."
SECOND = "Nobody had seen the like, said the miller, in forty years."
BODY = f"<p>{FIRST}</p><p>{SECOND}</p><p>So.</p>"
ARTICLE = f"{FIRST}\n{SECOND}\nSo."
LONG = "I agree, entirely, with all of this, and more, as ever, so there. " * 20

PAGES = {
    "named article": (f"<nav><a href=/>Home</a></nav><article><h1>Flood</h1>{BODY}</article><footer>Ours</footer>", f"Flood\n{ARTICLE}"),
    "plain containers": (
        f"<div><a href=/a>News</a> <a href=/b>Sport</a></div><div><h1>Flood</h1>{BODY}</div><div>All rights reserved</div>",
        f"Flood\n{ARTICLE}",
    ),
    "article in two parts": (
        f"<div><h1>Flood</h1><div>{BODY}</div><div><p>{SECOND}</p><p>{FIRST}</p></div><div><a href=/>More</a></div></div>",
        f"Flood\n{ARTICLE}\n{SECOND}\n{FIRST}",
    ),
    "asides in the article": (
        f'<article class="has-sidebar"><header><h2>Flood</h2></header><div class="ad">Buy, buy, buy</div>{BODY}'
        f'<aside>Read on</aside><form>Name <input></form><section id="comments"><p>{LONG}</p></section></article>',
        f"Flood\n{ARTICLE}",
    ),
    "page head and notices": (
        f'<header><h1>The Paper</h1></header><div role="alert">{LONG}</div><div id=cookie-notice>{LONG}</div><main>{BODY}</main>',
        ARTICLE,
    ),
    "form around the page": (f"<form><div>{BODY}</div></form>", ARTICLE),
    "scripts, comments, styles": (
        f'<style>p{{}}</style><script>a = "</p><p>no</p>"</script><!-- <p>no</p> --><div>{BODY}<noscript>no</noscript></div>',
        ARTICLE,
    ),
    "unclosed elements": (f"<nav><ul><li><a href=/>Home<article><p><b>{FIRST}<br><p>{SECOND}<p>So.", ARTICLE),
    "references and white space": ("<p>a &amp;\n\n b&nbsp;&eacute;&#x4e2d; <i>c</i>d<br>e 1 < 2 </p>", "a & b é中 cd e 1 < 2"),
    "list and table": (f"<article><ul><li>one<li>two</ul><table><tr><td>x<td>y</table>{BODY}</article>", f"one\ntwo\nx\ny\n{ARTICLE}"),
    "tag in an attribute": (f'<div title="<p>no</p> hidden > so" hiddenish>{BODY}</div>', ARTICLE),
    "only text": ("just words", "just words"),
    "only links": ("<nav><a href=/>Home</a></nav>", ""),
    "unfinished tag": ("<p>words <a href='x", "words <a href='x"),
}


@pytest.mark.parametrize("name", PAGES)
def test_article_is_found(name):
    html, text = PAGES[name]
    assert article_text(html) == text


def test_long_and_broken_pages_take_linear_time():
    for part in ("<", "<a b=", '<a href="', "<!--", "&", "<div>", "<p><b>", "</b>", "<li>"):
        article_text(part * 30_000)


def test_odd_rows(spark):
    rows = [(1, None, "x", "y"), (2, "", "x", "y"), (2, "", "x", "y"), (3, f"<p>{FIRST * 5000}</p>", "x", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, `a.b` string")
    found = extract_pages(pages)
    assert found.columns == ["page_id", "html", "a.b", "text", "n_chars"]
    assert sorted((r["page_id"], r["n_chars"], len(r["text"])) for r in found.collect()) == [
        (1, 0, 0), (2, 0, 0), (2, 0, 0), (3, 5000 * len(FIRST), 5000 * len(FIRST)),
    ]
    assert extract_pages(pages.limit(0)).count() == 0


def test_stored_pages(spark, sf001):
    """The stored pages mark their article, so its blocks can be cut out by pattern."""
    rows = extract_pages(spark.read.parquet(f"{sf001}/pages.parquet")).collect()
    assert len(rows) > 100
    for row in rows:
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        assert row["text"] == "\n".join(filter(None, blocks)), row["page_id"]
