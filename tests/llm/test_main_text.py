from __future__ import annotations

import random

from equitylens.llm import main_text

SCHEMA = "page_id long, url string, html string, `Text` string, template int"


def text_of(html: str) -> str:
    return main_text._Page(html).article()


def test_blocks_and_white_space():
    assert text_of("<article><h1>A &amp;  B</h1><p>one\n <b>two</b>&nbsp;three<p>fo<i>ur</i><br>five</article>") == "A & B\none two three\nfour five"
    assert text_of("<ul><li>a<li>b</ul>tail") == "a\nb\ntail"
    assert text_of("<table><tr><td>1<td>2<tr><td>3</table>") == "1\n2\n3"
    assert text_of("<p><b>bold<br><p>next</p></b> x") == "bold\nnext\nx"
    assert text_of("&am plain < text &lt;p&gt; &#233;") == "&am plain < text <p> é"


def test_what_is_no_article_goes():
    parts = ["<nav>a</nav>", "<footer>b</footer>", "<aside>c</aside>", "<form>d<input>e</form>", "<script>var x='</p>';</script>", "<style>p{}</style>", "<!-- f -->", '<div class="top-ad">g<p>h</p></div>', '<section id="comments"><article>i</article></section>', '<div role="banner">j</div>', '<div class="cookieNotice">k</div>', "<title>l</title>"]
    for part in parts:
        assert text_of(f"<body>{part}<article><header>Title</header><p>Text.</p>{part}</article>{part}</body>") == "Title\nText."


def test_furniture_around_the_article_stays():
    article = "<article><h1>Title</h1><p>Some text.</p></article>"
    for start, end in [('<div class="layout has-sidebar">', "</div>"), ("<form>", "</form>"), ('<div id="comments-open">', "</div>"), ("<head><title>t</title>", ""), ('<div role="form">', "</div>")]:
        assert text_of(f"{start}<nav>a</nav>{article}<footer>b</footer>{end}") == "Title\nSome text."
        assert text_of(f"{start}<nav>a</nav><div><p>Some longer text.</p></div>{end}<p>c</p>") == "Some longer text.\nc"
    assert text_of('<main><article class="post has-sidebar">One</article><article class="post has-sidebar">Two and more</article></main>') == "One\nTwo and more"
    assert text_of(f'<div class="has-sidebar"><article>One</article></div>{article}') == "One\nTitle\nSome text."


def test_long_furniture_beside_a_short_article_goes():
    assert text_of("<nav><a>Home page</a> <a>All our products</a> <a>Contact and imprint</a></nav><article><p>Short note.</p></article>") == "Short note."
    assert text_of("<article>Short note.</article><footer>Copyright of the company and all its authors</footer>") == "Short note."
    assert text_of('<p>Short note.</p><div class="comments"><article><p>I do not agree with this at all.</p></article></div>') == "Short note."
    assert text_of('<main>Short note.</main><section class="user-comments"><p>I do not agree with this at all.</p></section>') == "Short note."
    assert text_of('<div class="has-sidebar"><div class="sidebar">A long list of things to buy</div><p>Short note.</p></div>') == "Short note."


def test_made_up_pages_give_what_they_were_built_from():
    """Pages built at random from an article, furniture of any length and wrappers: only the article's blocks come back."""
    draw = random.Random(4)
    words = lambda most: " ".join(draw.choices(["one", "two", "three", "four &amp; five"], k=draw.randrange(1, most)))
    outside = [("<nav>", "</nav>"), ("<footer>", "</footer>"), ('<div class="ad">', "</div>"), ('<ul id="menu">', "</ul>"), ("<script>", "</script>"), ('<section class="comments"><article>', "</article></section>"), ('<div role="search">', "</div>"), ("<aside>", "</aside>")]
    wrappers = [("", ""), ("<form>", "</form>"), ('<div class="layout has-sidebar">', "</div>"), ("<div><div>", "</div></div>"), ('<div id="comments-open">', "</div>")]

    def furniture() -> str:
        return "".join(a + words(60) + b for a, b in draw.choices(outside, k=draw.randrange(4)))

    for _ in range(300):
        blocks = [words(20) for _ in range(draw.randrange(1, 6))]
        kind = draw.choice(["article", "main"])
        inner = "".join(furniture() * draw.randrange(2) + f"<p>{b}</p>\n" for b in blocks)
        a, b = draw.choice(wrappers)
        page = f"<html><body>{furniture()}{a}{furniture()}<{kind}>{inner}</{kind}>{furniture()}{b}{furniture()}</body></html>"
        assert text_of(page) == "\n".join(blocks).replace("&amp;", "&"), page


def test_headers_belong_to_the_site_or_the_article():
    assert text_of("<header><h1>Site</h1></header><article><header>Title</header>x</article>") == "Title\nx"


def test_templates_of_a_host(spark):
    """Pages made up for the test: their furniture has no telling names."""
    menu = lambda i: f'<div class="y"><a href="/{i}">Item {i * 7}</a> <a>Another {i * i}</a></div>' if i < 100 else ""
    page = lambda i, text: f'<html><body>{menu(int(text.split()[-1]) if text.split()[-1].isdigit() else 100)}<div class="x"><p>Our shop</p><div>Buy {i % 2}</div></div><div><p>{text}</p><p>Same remark</p></div><div>Call us</div></body></html>'
    rows = [(i, f"https://a.example/{i}", page(i, f"Text {i}"), "old", 1) for i in range(30)]
    rows += [(100 + i, f"https://b.example/{i}", page(0, "One text"), "old", 1) for i in range(30)]
    rows += [(200, None, None, None, None), (201, "no url", "", "old", 1), (202, "https://c.example", "<p>" + "long " * 100000, "old", 1), (203, "https://c.example", "<div>" * 3000 + "deep", "old", 1), (None, "https://a.example/x", page(0, "Text x"), "old", 1)]
    out = main_text.main_texts(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["page_id", "url", "html", "template", "text"]
    texts = {r.page_id: r.text for r in out.collect()}
    assert len(texts) == len(rows)
    assert all(texts[i] == f"Text {i}" for i in range(30)) and texts[None] == "Text x"
    assert all(texts[100 + i] == "Our shop\nBuy 0\nOne text\nSame remark\nCall us" for i in range(30))
    assert texts[200] == texts[201] == "" and texts[202] == ("long " * 100000).strip() and texts[203] == "deep"
    repeated = main_text.main_texts(spark.createDataFrame(rows + rows, SCHEMA)).collect()
    assert sorted((r.page_id or -1, r.text) for r in repeated) == sorted((i or -1, t) for i, t in texts.items() for _ in range(2))
    assert main_text.main_texts(spark.createDataFrame([], SCHEMA)).collect() == []
