"""Main text of made-up pages."""

from __future__ import annotations

from dockflow.llm.page_text import Page, with_main_text

SHOP = "http://shop.example.org"


def text(html, template=()):
    return Page(html).text(set(template))


def test_blocks_references_and_unclosed_elements():
    assert text("<article><h1>A &amp; B</h1><p><b>one<br>two\n three<p>4 &lt; 5</article>") == "A & B\none two three\n4 < 5"
    assert text("<head><title>t</title><style>p{}</style><script>var t='</p>';</script><p>a<div>b</div>c") == "a\nb\nc"
    assert text("<ul><li>a<li>b<ul><li>c</ul></ul>") == "a\nb\nc"
    assert text("plain &copy &am") == "plain © &am"
    assert text("") == text("<p> </p>") == text("<!-- x -->") == ""
    assert text("<div>" * 5000 + "deep") == "deep"


def test_what_surrounds_an_article_goes():
    page = ("<body class='with-sidebar'><header>top</header><nav><ul><li>menu</ul></nav><div class='ad'>buy</div>"
            "<article><header><h1>Title</h1></header><p>Body</p><form>mail</form>"
            "<section id='comments'><article>first!</article></section></article><footer>end</footer>")
    assert text(page) == "Title\nBody"
    assert text(page.replace("article", "div")) == "Body"
    assert text("<div role='navigation'>x</div><main>y</main><p>z") == "y"


def test_elements_that_recur_on_a_host_go(spark):
    box = "<div class='box'>Every page of the shop says this.</div>"
    rows = [(i, f"{SHOP}/{i}", f"<body>{box}<p>Text {i}</p><div>{box}</div>", "x") for i in range(8)]
    rows += [(20 + i, f"{SHOP}/a{i}", f"<article>{box}<p>Copied article</p></article>", "x") for i in range(9)]
    rows += [(30, "http://other.example.org/", f"<body>{box}<p>Text</p>", "x"), (31, None, box, "x"), (32, SHOP, None, None),
             (0, *rows[0][1:])]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    found = [(r.page_id, r.text) for r in with_main_text(pages).collect()]
    assert len(found) == len(rows)
    said = "Every page of the shop says this."
    expected = {i: f"Text {i}" for i in range(8)} | {20 + i: "Copied article" for i in range(9)} | {
        30: f"{said}\nText", 31: said, 32: ""}
    assert set(found) == set(expected.items())


def test_an_empty_table(spark):
    assert with_main_text(spark.createDataFrame([], "url string, html string")).collect() == []
