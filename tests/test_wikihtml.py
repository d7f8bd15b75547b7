"""Reading wiki pages: containers, sections, figures and answer choices.

All pages here are made up for the tests; they copy the layout of the wiki's
article container, not any real page.
"""

from bankwright.functions import wikihtml as W
from bankwright.operators import extract as X


def page(body: str, head: str = "") -> str:
    return (
        f"<html><head>{head}</head><body><div id='content'>"
        f"<div class=\"mw-parser-output\">{body}</div></div></body></html>"
    )


PROBLEM = '<h2><span class="mw-headline">Problem</span><span class="mw-editsection">[edit]</span></h2>'


def test_container_found_only_outside_comments_and_scripts():
    assert not W.read_page("<html><!-- <div class='mw-parser-output'> --></html>")["has_content"]
    assert not W.read_page("<script>var s = '<div class=\"mw-parser-output\">';</script>")["has_content"]
    assert not W.read_page("<div class='mw-parser-output-x'>x</div>")["has_content"]
    assert W.read_page("<div class='a  mw-parser-output b'>x</div>")["has_content"]


def test_problem_and_first_solution_sections():
    html = page(
        PROBLEM
        + "<p>What is <img alt='$1+1$' class='latex' src='//x/latex/a.png'> ?</p>"
        + "stray text<p>(A) 1 (B) 2 (C) 3 (D) 4 (E) 5</p>"
        + "<h2><span class='mw-headline'>Solution 1 (Algebra)</span></h2><p>It is 2.</p>"
        + "<h3>Solution 2</h3><p>Other.</p><h2>See Also</h2><p>links</p>"
    )
    r = W.read_page(html)
    assert r["problem_text"] == "What is $1+1$ ? (A) 1 (B) 2 (C) 3 (D) 4 (E) 5"
    assert r["solution_text"] == "It is 2."
    assert r["full_text"].startswith("Problem [edit] What is $1+1$")


def test_problem_section_runs_to_next_h2_but_solution_stops_at_h3():
    html = page(PROBLEM + "<p>Find x.</p><h3>Solution</h3><p>x is 3.</p><h2>See Also</h2>")
    r = W.read_page(html)
    assert r["problem_text"] == "Find x. Solution x is 3."
    assert r["solution_text"] == "x is 3."


def test_unclosed_tags_entities_and_script_markup():
    html = page(
        PROBLEM + "<p><b>Bold &amp; brave&nbsp;text<p>second"
        + "<script>document.write('</p><h2>Solution</h2>')</script>"
        + "<h2>Solution</h2><p>Done, e.g. here.</p>"
    )
    r = W.read_page(html)
    # The paragraphs are never closed, so the solution heading nests inside
    # them and its text is part of the problem section, as a lenient reader
    # builds the tree; the script's markup stays code.
    assert r["problem_text"] == "Bold & brave text second Solution Done, e.g. here."
    assert r["solution_text"] == "Done, e.g. here."


def test_no_problem_heading_gives_empty_sections():
    r = W.read_page(page("<h2>Video Solution</h2><p>watch</p>"))
    assert r["has_content"] and r["problem_text"] == "" and r["solution_text"] == ""


def test_images_in_problem_scope():
    html = page(
        PROBLEM + "<p><img alt='$x$' class='latex' src='//x/latex/b.png' width='20' height='10'>"
        "<img src='/images/AMC_Logo.png'></p><p><img src='/images/figure_1.png'></p>"
        "<h3>Solution</h3><p><img src='/images/other.png'></p>"
    )
    imgs = W.read_page(html)["images"]
    assert [i["src"] for i in imgs] == ["//x/latex/b.png", "/images/AMC_Logo.png", "/images/figure_1.png"]


def test_figure_rule(spark):
    rows = [
        ("//x/latex/a.png", "$x$", "latex", "20", "10", False),
        ("/images/AMC_Logo.png", "", "", None, None, False),
        ("/images/figure.png", "", "", None, None, True),
        ("//x/latex/a.png", "[asy] draw((0,0)--(1,1));", "latexcenter", None, None, True),
        ("//x/latex/a.png", "$y$", "latex", "101", "150", True),
        ("//x/latex/a.png", "$y$", "latex", "101px", "150", False),
        ("//x/other.png", "", "LaTeX", None, None, False),
    ]
    df = spark.createDataFrame(rows, "src string, alt string, cls string, width string, height string, want boolean")
    from pyspark.sql import functions as F

    got = df.select(X.image_is_figure(F.struct("src", "alt", "cls", "width", "height")).alias("f"), "want").collect()
    assert [r.f for r in got] == [r.want for r in got]


def test_answer_choices_inline_then_latex_line(spark):
    rows = [
        ("Pick one (A) 1 (B) 2 (C) 3 (D) 4 (E) 5", "", "(A) 1 (B) 2 (C) 3 (D) 4 (E) 5"),
        ("No choices here", r"x $\textbf{(A)}$ 1 $\textbf{(B)}$ 2 $\textbf{(E)}$ 5 end", r"$\textbf{(A)}$ 1 $\textbf{(B)}$ 2 $\textbf{(E)}$ 5 end"),
        ("(A) only (B) partial", "", None),
    ]
    df = spark.createDataFrame(rows, "problem_text string, full_text string, want string")
    got = df.select(X.answer_choices().alias("c"), "want").collect()
    assert [r.c for r in got] == [r.want for r in got]


class _ReadToEnd(W._TreeBuilder):
    """The same tree builder, but it never stops early: it reads every page to its last byte."""

    def _open(self, tag, attrs, push):
        super()._open(tag, attrs, push)
        self.container_depth = None


def _read_whole_page(html: str) -> dict:
    tree = _ReadToEnd()
    tree.feed(html)
    tree.close()
    original = W.parse
    try:
        W.parse = lambda _: tree
        return W.read_page(html)
    finally:
        W.parse = original


def test_stopping_at_container_end_changes_nothing_on_made_up_markup():
    cases = [
        page(PROBLEM + "<p>a</p>") + "<div class='footer'><h2>Problem</h2><img src='x.png'></div>",
        '<div class="mw-parser-output"/><h2>Problem</h2><p>x</p></div>',
        '<body><div class="mw-parser-output"><h2>Problem</h2><p>a</body><p>b</p>',
        '<div><div class="mw-parser-output"><h2>Problem</h2><p>a</div></div><div>tail</div>',
        '<div class="mw-parser-output"><h2>Problem</h2><p>a <img alt="$x$" src="y.png">',
    ]
    for html in cases:
        assert W.read_page(html) == _read_whole_page(html)


def test_stopping_at_container_end_changes_nothing_on_table_pages(sf_small, odd_dir):
    import pyarrow.parquet as pq

    for folder in (sf_small, odd_dir):
        pages = pq.read_table(f"{folder}/wiki_pages.parquet", columns=["html"]).column("html").to_pylist()
        for html in pages:
            assert W.read_page(html or "") == _read_whole_page(html or "")


def _read_by_standard_parser(html: str) -> dict:
    original = W._TreeBuilder.read_plain
    try:
        W._TreeBuilder.read_plain = lambda self, html: 0
        return W.read_page(html)
    finally:
        W._TreeBuilder.read_plain = original


def test_plain_markup_needs_no_standard_parser(monkeypatch):
    html = "<!DOCTYPE html>\n<!-- a-b -->" + page(
        PROBLEM + "<p>2 &lt; 3 <img alt=\"$x &amp; y$\" src=\"a.png\" hidden> or<br/>so</p><h2>Solution</h2><p>Yes.</p>",
        head="<script>var s = '</p><h2>';</script><style>p{margin:0}</style>",
    ).replace("'", '"')
    want = _read_by_standard_parser(html)
    monkeypatch.setattr(W._TreeBuilder, "goahead", lambda self, end: None)
    assert W.read_page(html) == want
    assert want["problem_text"] == "2 < 3 $x & y$ or so" and want["solution_text"] == "Yes."


def test_plain_markup_reads_as_by_the_standard_parser(odd_dir):
    import random

    import pyarrow.parquet as pq

    pages = pq.read_table(f"{odd_dir}/wiki_pages.parquet", columns=["html"]).column("html").to_pylist()[:60]
    # Markup that is damaged on purpose for this test.
    bits = ["<", ">", '"', "'", "/", "--", "<!--", "&amp", "</div>", "<h2>Problem", "<img alt=x/>", "<template>", "<script>", "</STYLE >",
            "<style>", "<![CDATA[", "<?x", "</", "\x0b", "\xa0", '<a b c="d>" e>', "<p/>", "<svg:a>"]
    pick = random.Random(7)
    for html in pages:
        for _ in range(10):
            at = pick.randrange(len(html or "") + 1)
            damaged = (html or "")[:at] + pick.choice(bits) + (html or "")[at:]
            assert W.read_page(damaged) == _read_by_standard_parser(damaged)
