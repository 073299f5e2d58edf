"""Main text of made-up pages: named regions, fixed texts and link lists go, articles stay whole."""

from deskbook.llm.templates import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header>Site</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- note <p>no</p> -->
<div class="cookie-notice">We use cookies</div><div class="x1">Read our fine paper every day</div>
<div class="x2"><a href="/1">First link</a> <a href="/2">Second link</a></div>
<div class="text"><h1>Title {0}</h1><p><b>One</b>two &amp; three&nbsp;{0}<br><p>Next   line
 <i>here</i><ul><li>item {0}</ul></div>
<aside>Side</aside><form><label>Mail</label></form><div id="comments"><p>Nice!</p></div><footer>&copy; Site</footer>"""


def test_templates_of_a_host(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.format(i)) for i in range(8)]
    rows += [(8, "http://B.example", "<article><header><h1>A</h1></header>b<p>c</article><div>other</div>"), (9, None, None),
             (10, "http://c.example/x", ""), (11, None, "plain &lt;text&gt; 1 < 2"), (11, None, "plain &lt;text&gt; 1 < 2")]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS host", "2 AS text")
    got = sorted((r.page_id, r.url, r.text) for r in extract_text(docs).where("url IS NOT NULL").collect())
    assert got == [(i, f"https://a.example/{i}", f"Title {i} Onetwo & three {i} Next line here item {i}") for i in range(8)] + [
        (8, "http://B.example", "A b c"), (10, "http://c.example/x", "")]
    assert sorted(r.text for r in extract_text(docs).where("url IS NULL").collect()) == ["", *["plain <text> 1 < 2"] * 2]
    assert extract_text(docs.where("false")).count() == 0


def test_copies_of_one_article_stay(spark):
    page = "<nav><a href='/'>Home</a></nav><article><p>The same article.</article><footer>{}</footer>"
    docs = spark.createDataFrame([(i, "http://a.example/", page.format(i)) for i in range(20)], "page_id long, url string, html string")
    assert {r.text for r in extract_text(docs).collect()} == {"The same article."}


def test_broken_markup():
    assert main_text("<p>a<div>b</p></div></div></nav>c<script>x", set()) == "a b c"
    assert main_text("<div <p>a</p><a href='x>b</a> <!-- open", set()) == "a b"
    assert main_text("<div>" * 2000 + "deep" + "</section>" * 2000, set()) == "deep"
    long = "wé " * 300_000
    assert main_text(f"<article>{long}</article>", set()) == long.strip()
