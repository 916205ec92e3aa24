"""Main text of made-up pages."""

import pytest

from textsieve.llm.html_text import best_path, extract_text, read_page, text_under

SCHEMA = "page_id long, url string, html string"
BODY = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class=page><nav><ul><li><a href="/a>b">Home</a></ul></nav><!-- ad > --><div class="ad-box">Buy!</div>
<div id="post-%d"><h1>A &amp; B&nbsp;&lt;c&gt;</h1><p><b>One
 two<br>three<p>Four <a href=x>linked</a>.</p><ul><li>x<li>y</ul><form>Name <input></form>
<section class="comments"><p>First!</p></section><p>caf&eacute; &amp</div><footer>&copy; me</footer>"""
TEXT = "A & B <c>\nOne two three\nFour linked.\nx\ny\ncafé &"


def own_text(html):
    return text_under(read_page(html), None)


def test_article_without_surroundings():
    assert own_text(BODY % 3) == TEXT
    assert best_path(read_page(BODY % 3))[0] == best_path(read_page(BODY % 41))[0]


def test_odd_markup():
    assert own_text(None) == own_text("") == own_text("<p></p>") == ""
    assert own_text("no tags,  1 < 2") == "no tags, 1 < 2"
    assert own_text("<p>a</b>b</div>c<artic") == "a" "b\nc"
    assert own_text("<div>" * 3000 + "deep") == "deep"
    assert own_text("<p>unclosed <!-- comment") == "unclosed"
    assert own_text("<article><p>" + "long " * 50_000 + "</article>") == ("long " * 50_000).strip()


@pytest.mark.parametrize("start, end", [
    ('<body class="has-sidebar">', "</body>"), ('<body class="right-sidebar"><div id="page">', "</div></body>"),
    ('<body><form action="/">', "</form></body>"), ('<body><div class="header-fixed menu">', "</div></body>"),
    ('<html class="login"><body><main class="with-menu"><article class="widget">', "</article></main></body></html>")])
def test_wrappers_named_like_asides_keep_their_text(start, end):
    inner = '<div class="sidebar">Beside</div><p>The text of the page itself.</p><form>Name</form>'
    assert own_text(start + inner + end) == "The text of the page itself."


def test_replies_longer_than_the_article_are_left_out():
    assert own_text(f'<body><p>A short article.</p><div id="comments"><p>{"I agree. " * 9}</p></div></body>') \
        == "A short article."


def test_title_lead_and_sections_stay_with_the_body_of_an_article(frame):
    html = ('<body><div class="top"><a href="/">Home page</a></div><article><h1>Title</h1><p>Lead</p><div class="body">'
            '<p>{0}</p></div><section class="more"><p>End</p></section></article><div class="x">Elsewhere</div></body>')
    text = "long text " * 20
    pages = frame([(i, "http://a.net/", html.format(text)) for i in range(3)], SCHEMA)
    assert {r.text for r in extract_text(pages).collect()} == {f"Title\nLead\n{text.strip()}\nEnd"}


def test_hosts_vote_on_the_path(frame):
    template = '<main><p>{}</p></main><div class="x"><p>{}</p></div>'
    pages = [(i, "http://a.net/1", template.format("real text " * 9, "aside")) for i in range(5)]
    pages += [(7, "http://a.net/2", template.format("short", "a much longer aside")),
              (8, "http://b.net/2", template.format("short", "a much longer aside")),
              (9, "http://a.net/3", "<article><p>other template</p></article>"),
              (10, None, None), (10, None, None)]
    rows = frame([(*p, "clash") for p in pages], SCHEMA + ", host string")
    got = sorted((r.page_id, r.text) for r in extract_text(rows).collect())[5:]
    assert got == [(7, "short"), (8, "a much longer aside"), (9, "other template"), (10, ""), (10, "")]
    assert extract_text(rows.limit(0)).count() == 0


def test_inserts_longer_than_the_article_are_left_out():
    for insert in ('<div class="ad">', '<div class="notice">', "<form>"):
        text = f"{insert}{'Much longer than the article. ' * 5}</{insert[1:].split()[0].strip('>')}>"
        assert own_text(f"<body><article><p>Short.</p>{text}</article></body>") == "Short."
    assert own_text("<article><header><h1>Title</h1><p>By me</p></header><p>Text.</p></article>") == "Title\nText."


def test_deep_pages_take_linear_time():
    assert own_text("<div>" * 50_000 + "</b>" * 50_000 + "deep") == "deep"
