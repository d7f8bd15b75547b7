"""Main text of pages: articles stay whole, page furniture goes, broken markup is read."""

import time

from bankwright.llm import maintext

# A page made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body>
<header><a href="/">Site</a> Welcome, reader.</header><nav><ul><li><a href="/a">A</a></li><li>B, c.</li></ul></nav>
<div class="cookie-notice">We use cookies, and more. Much more, in fact.</div>
<article><header><h1>A &amp; B</h1></header><p>First,
  <b>bold</b>&nbsp;text&#33;<br>More.<p>Second <i>para</i>graph, unclosed <script>var x = "</p>";</script>
<ul><li>item one<li>item two</ul><!-- <p>gone</p> --></article>
<div class="comments"><p>Great article, thanks. I liked it, a lot, really.</p></div>
<aside><p>Also read, perhaps, this.</p></aside><form><input name=q> Search, please.</form><footer>&copy; 2024, all rights.</footer>"""


def test_article_without_furniture():
    assert maintext.main_text(PAGE) == "A & B\nFirst, bold text! More.\nSecond paragraph, unclosed\nitem one\nitem two"


def test_ratios_without_an_article_tag():
    prose = "This sentence, with a comma, is part of the text. " * 6
    page = f"<div><span>x</span></div><table><tr><td>1<td>2<tr><td>3</table><div><p>{prose}</p><p>{prose}</p></div><ul><li><a href=1>one</a><li><a href=2>two</a></ul>"
    assert maintext.main_text(page) == "\n".join([prose.strip()] * 2)


def test_short_parts_of_a_text_stay():
    """Headings, list items and table cells belong to the text, with or without an article element."""
    prose = "Some words, and then some more of them. " * 15
    short = [f"Short part number {i}" for i in range(24)]
    parts = "".join(f"<h2>{a}</h2><p>{prose}</p><ul><li>{b}<li>{c}</ul><table><tr><td>{d}<td>{e}</table><div><dl><dt>{f}</dl></div>" for a, b, c, d, e, f in zip(*[iter(short)] * 6))
    want = "\n".join(["Title"] + [x for i in range(0, 24, 6) for x in (short[i], prose.strip(), *short[i + 1 : i + 6])])
    menu = "<ul><li><a href=1>one</a><li><a href=2>two</a></ul>"
    for page in (
        f"<body>{menu}<article><h1>Title</h1>{parts}</article>{menu}",
        f"<body>{menu}<div><h1>Title</h1>{parts}</div>{menu}",
        f"<body>{menu}<div><h1>Title</h1><div>{parts}</div></div>{menu}",
    ):
        assert maintext.main_text(page) == want
    items = "".join(f"<li>{x}" for x in short)
    assert maintext.main_text(f"<article><ul>{items}</ul></article><div>{prose}</div>").startswith("\n".join(short))


def test_names_hide_no_text():
    """A class, id or role with a furniture word hides neither sections of a text nor what holds most of it."""
    prose = ("Some words, and then some more of them. " * 8).strip()
    text = (
        f'<h1>Title</h1><p>{prose}</p><h2 id="related-work">Related work</h2><p>{prose}</p>'
        f'<section id="search-trees"><h2>Search trees</h2><ul><li>short</ul></section><section id="search"><h2>Search</h2><p>{prose}</p></section>'
        '<div class="ad">Buy this, now.</div><div class="share-buttons">Share it.</div>'
    )
    want = "\n".join(["Title", prose, "Related work", prose, "Search trees", "short", "Search", prose])
    around = '<div class="cookie-notice">We use cookies, and more.</div>', '<div class="comments"><p>Thanks, I liked it.</p></div>'
    for start, end in (
        ("<article>", "</article>"),
        ("<div>", "</div>"),
        ('<div class="content no-sidebar"><article>', "</article></div>"),
        ('<div class="content no-sidebar">', "</div>"),
        ('<article class="x"><div class="sidebar-left">', "</div></article>"),
    ):
        assert maintext.main_text(f"<body>{around[0]}{start}{text}{end}{around[1]}") == want
    assert maintext.main_text(f"<body><form action=x><article>{text}</article></form>") == want
    assert maintext.main_text(f"<body><form action=x><nav>A, b.</nav><div>{text}</div></form>") == want
    assert maintext.main_text(f"<head><title>No</title><body><nav>A, b.<main>{text}</main>") == want


def test_furniture_inside_articles():
    """Forms, notices, link lists and readers' comments go, however long the comments are; the text stays."""
    prose = "Some words, and then some more of them. " * 8
    text = f"<h1>Title</h1><p>{prose}</p><ul><li>short<li>item with <a href=x>a link</a></ul>"
    want = "\n".join(["Title", prose.strip(), "short", "item with a link"])
    extra = (
        "<form><label>Your name, please</label> <p>Sign up, it is free.</p></form>"
        '<div class="notice">This page, as you know, is old.</div>'
        '<div class="related"><a href=1>one</a> <a href=2>two</a></div>'
        "<ul><li><a href=1>Home</a><li><a href=2>News</a></ul>"
    )
    replies = f'<article class="comment"><p>{prose * 3}</p></article>' * 4
    for page in (f"<article>{text}{extra}</article>{replies}", f"<main>{extra}{text}</main>{replies}", f"<main>{text}<section class=comments>{replies}</section></main>"):
        assert maintext.main_text(f"<body>{page}") == want
    # A page of nothing but comments is about them.
    assert prose.strip() in maintext.main_text(f"<body>{replies}")


def test_broken_markup_takes_linear_time():
    for piece in ("<a ", "<div>", "<script ", "<div>x", "<a>x<p>", "<b title='", '<i x="', "</div", "<li><ul>", "<!-", "<article>x"):
        page = piece * (1_000_000 // len(piece))
        start = time.process_time()
        maintext.main_text(page)
        assert time.process_time() - start < 10, piece


def test_odd_pages(spark):
    pages = [None, "", "<", "<p", "text only", "</p></div>", "<!-- open", "<script>x", "a < b and c > d", "<p>" * 3000 + "deep"]
    rows = spark.createDataFrame([(i, p, "own") for i, p in enumerate(pages)], "page_id long, html string, n_chars string")
    got = [r.text for r in maintext.extract_main_text(rows).orderBy("page_id").collect()]
    assert got[:3] == ["", "", "<"] and got[4] == "text only" and got[6:8] == ["", ""] and got[9] == "deep"
    assert maintext.extract_main_text(rows.limit(0)).count() == 0
    assert maintext.extract_main_text(rows, name="n_chars").columns == ["page_id", "html", "n_chars"]


def test_pages_of_a_table(spark, sf_small):
    """The tables' pages hold their text in one article element, which a plain search can cut out."""
    import html
    import re

    pages = spark.read.parquet(f"{sf_small}/pages.parquet")
    for r in maintext.extract_main_text(pages).collect():
        article = re.search(r"<article>(.*?)(</article>|$)", r.html, re.S)[1]
        blocks = (" ".join(html.unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article))
        assert r.text == "\n".join(b for b in blocks if b)
