"""Main text of made-up pages with known articles."""

from schoolreach.llm.html_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Menu</a></ul></nav>
<div class="cookie-notice">We use cookies, many of them, and tell you at length about each and every one of them.</div>
<div class="wrap"><div class="post post-{n}"><h1>Head &amp; line</h1><p>First   part<br>after <b>bo</b>ld &lt;tag&gt;<p>Second&nbsp;part {n}
with a <a href="x">link</a>.</p><!-- <p>hidden</p> --><div class="ad">Buy</div><form><input name=a>Sign up</form></div>
<div id="comments"><p>A reader writes very much here, more than the article has, on and on and on and on and on.</p></div></div>
<aside>Side</aside><footer>&copy; all</footer></body></html>"""
TEXT = "Head & line First part after bold <tag> Second part {n} with a link."


def test_article_alone_remains():
    assert main_text(PAGE.replace("{n}", "7")) == TEXT.replace("{n}", "7")


def test_all_parts_of_an_article_remain():
    body = "The longest part of the article, with more text than all of its other parts have together."
    parts = f'<div class="intro"><p>Intro.</p></div><div class="body"><p>{body}</p></div><section class="end">End.</section>'
    text = f"Title Intro. {body} End."
    for head in ("<h1>Title</h1>", '<header class="entry-header"><h1>Title</h1></header>'):
        for start, end in (("<article>", "</article>"), ('<div class="post w-1/2" id="post-7">', "</div>"), ('<div id="main-content">', "</div>")):
            page = f'<body><header>Site</header>{start}{head}{parts}<div class="related">More</div>{end}<div class="box">Box</div></body>'
            assert main_text(page) == text
    assert main_text(f"<body><main><h1>Title</h1>{parts}</main><div>Box</div></body>") == text


def test_names_do_not_cost_the_article_its_text():
    long = "The body of the article says all there is to say here, at some length."
    for body in (f'<p class="related">{long}</p>', f'<div class="widget"><p>{long}</p></div>', f'<h2 class="banner">{long}</h2>'):
        assert main_text(f"<body><article><h1>Title</h1>{body}</article></body>") == f"Title {long}"
    for name in ("post-comments-list", "commentList", "COMMENTS", "page-Sidebar-left"):
        assert main_text(f'<body><article><p>{long}</p><div class="{name}">{long * 3}</div></article></body>') == long
    assert main_text(f'<body><article><p>{long}</p><div class="widget">Buy</div></article></body>') == long


def test_headline_beside_the_article():
    text = "The text of the article is longer than all that stands around it."
    article = f"<article><p>{text}</p></article>"
    assert main_text(f"<body><main><h1>Title</h1>{article}<p>Note.</p></main><div>Box</div></body>") == f"Title {text} Note."
    menu = '<ul><li><a href="/">Some page</a></li></ul>'
    assert main_text(f"<body><main>{menu}<h1>Title</h1>{article}{menu}</main></body>") == f"Title {text}"


def test_article_made_of_links():
    links = "".join(f'<p><a href="/{i}">Chapter {i} of the book</a></p>' for i in range(5))
    text = " ".join(f"Chapter {i} of the book" for i in range(5))
    assert main_text(f"<body><div>Short box.</div><article>{links}</article></body>") == text


def test_images_do_not_part_words():
    assert main_text("<article>foo<img src=a>bar <img> end</article>") == "foobar end"


def test_broken_pages():
    assert main_text(None) == main_text("") == main_text("<p") == ""
    assert main_text("just text, a < b") == "just text, a < b"
    assert main_text("<article><p><b>One<br><p>Two</p><p>Three &amp; fo") == "One Two Three & fo"
    assert main_text('<div class="sidebar-page"><p>All is in here.</p></div>') == "All is in here."
    assert main_text("<p>" + "<i>x</i>" * 50_000 + "<a '" * 2000).startswith("xxx")


def test_pages_follow_the_container_of_their_host(spark):
    short = ('<html><body><div class="wrap"><div class="post post-9"><p>Short.</p></div><div class="box">'
             "A box with long text that would win on this page if it had to choose all alone.</div></div></body></html>")
    rows = [(i, "http://a.example/%d" % i, PAGE.replace("{n}", str(i)), "old") for i in range(5)]
    rows += [(5, "https://A.example:80/x", short, "old"), (6, "http://b.example/", short, None), (7, None, None, None), (7, None, None, None)]
    found = sorted((r["page_id"], r["text"]) for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect())
    assert found[:6] == [(i, TEXT.replace("{n}", str(i))) for i in range(5)] + [(5, "Short.")]
    assert found[6][1].startswith("A box") and found[7:] == [(7, ""), (7, "")]
    assert extract_main_text(spark.createDataFrame([], "url string, html string")).count() == 0
