"""Main text extraction, on pages made up for these tests."""

import pytest

from cyclewise.llm.markup import parse
from cyclewise.llm.webpages import extract_main_text

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><article>no";</script></head>
<body class="has-sidebar"><header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>no</p> -->
<div class="ad-slot">Buy!</div><div>Before</div><article id=x><header><h1>A &amp; B</h1></header>
<p><b>One<br>two&nbsp; &#233;<p>3 < 4 <a title="a>b">link</a>ed</p><ul><li>x<li>y</ul>
<aside>Also</aside><form>Name <input></form><div class="comments"><article>First!</article></div></article>
<footer>&copy; us</footer>"""


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, text string, host string")


def test_articles_lose_everything_around_and_markup_inside(spark):
    odd = [None, "", "plain  text", "<p", "<div>" * 30_000 + "deep", "<p>" + "long " * 200_000, "&lt;p&gt; &unknown; &#0;"]
    rows = [(k, f"http://a.example/{k}", t, "x", None) for k, t in enumerate([ARTICLE, *odd, ARTICLE])]
    rows += [rows[0], (None, None, "no <i>i</i>d", None, None)]
    found = extract_main_text(pages(spark, rows)).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    assert texts[0] == texts[8] == "A & B\nOne two é\n3 < 4 linked\nx\ny"
    assert texts[1] == texts[2] == texts[4] == "" and texts[3] == "plain text" and texts[5] == "deep"
    assert texts[6] == ("long " * 200_000).strip() and texts[7] == "<p> &unknown; �" and texts[None] == "no id"
    assert extract_main_text(pages(spark, [])).count() == 0


def test_sites_without_declared_articles_lose_what_their_pages_share(spark):
    """Neither tags nor names tell the parts of these pages apart."""

    def page(k, top="Home News Contact"):
        story = f"<div class=b><h2>Story {k}</h2><p>Text {k * k}</p><p>Shared line</p></div>"
        return f"<body><div class=a><p>{top}</p></div>{story}<div class=c>Imprint {k % 2}</div></body>"

    rows = [(k, f"http://site.example/{k}", page(k), None, None) for k in range(40)]
    rows += [(100, "http://other.example/", page(1), None, None)]
    # Copies of one page are no sign of a template.
    rows += [(200 + k, f"http://copies.example/{k}", page(7), None, None) for k in range(30)]
    texts = {r.page_id: r.text for r in extract_main_text(pages(spark, rows)).collect()}
    assert all(texts[k] == f"Story {k}\nText {k * k}\nShared line" for k in range(40))
    assert texts[100] == "Home News Contact\nStory 1\nText 1\nShared line\nImprint 1"
    assert texts[200] == texts[229] == texts[100].replace("Story 1", "Story 7").replace("Text 1", "Text 49")


def test_marked_articles_lose_what_their_site_repeats(spark):
    """The main element holds the site's menu and imprint too, and only the tree can tell."""

    def page(k, article="main"):
        story = f"<h1>Daily report</h1><div class=b><p>Text {k * k} of a long story</p><div class=d>Read {k} more</div></div>"
        return f"<body>Top<{article}><div class=a><p>Home News</p></div>{story}<div class=c>Imprint</div></{article}>"

    rows = [(k, f"http://site.example/{k}", page(k), None, None) for k in range(40)]
    # Most of these articles is the same, but it is all there is.
    same = "<article><h1>Part {}</h1><div><p>The same long text on every page</p></div></article>"
    rows += [(100 + k, f"http://same.example/{k}", same.format(k), None, None) for k in range(40)]
    rows += [(200, "http://other.example/", page(1), None, None)]
    texts = {r.page_id: r.text for r in extract_main_text(pages(spark, rows)).collect()}
    assert all(texts[k] == f"Daily report\nText {k * k} of a long story\nRead {k} more" for k in range(40))
    assert all(texts[100 + k] == f"Part {k}\nThe same long text on every page" for k in range(40))
    assert texts[200] == "Home News\nDaily report\nText 1 of a long story\nRead 1 more\nImprint"


@pytest.mark.parametrize("html, blocks", [
    ("<table><tr><td>a<td>b<tr><td>c</table>d", ["a", "b", "c", "d"]),
    ("<dl><dt>a<dd>b<p>c<dt>d</dl></div></p>e", ["a", "b", "c", "d", "e"]),
    ("a<b>b</b>c<textarea><p>no</TEXTAREA >d<script>", ["abcd"]),
    ('<p title="x>y" class=\'z\'>a</p\n><!-- > -->b<!c>', ["a", "b"]),
])
def test_broken_markup(html, blocks):
    branches, found = parse(html)
    assert found == blocks and all(b.first_block <= b.end_block and k < b.end for k, b in enumerate(branches))
