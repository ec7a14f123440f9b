"""Main text of pages: made-up markup, host templates, and the test tables."""

import html
import re

from cinelake.llm import jobs
from cinelake.llm.pages import main_text, page_blocks

ARTICLE = """<html><head><title>no</title><style>p{}</style></head><body><nav><p>menu</p></nav><div class="cookie-notice">ok?</div>
<article><h1>Tea &amp; <i>cake</i></h1><p>One<br>two&nbsp; three <p><b>four <a href="/">five</a>.<div class="ad">buy</div><p>six<script>var t="</p>";</script>
<ul><li>a<li>b</ul><section id="comments"><p>first!</p></section><aside>more</aside><form>mail</form>end</article><footer>&copy; me</footer>"""


def test_article_blocks():
    assert page_blocks(ARTICLE) == ("\n\n".join(["Tea & cake", "One two three", "four five.", "six", "a", "b", "end"]), "")
    for empty in (None, "", "<", "<p", "<article></article>", "<!-- x -->", "<div class='ad'>x"):
        assert page_blocks(empty)[0] == ""


def test_names_that_only_contain_a_word_keep_their_text():
    for tag in ("body", "main", "article"):
        for names in ("no-sidebar", "post category-social", "comments-open", "sidebar"):
            assert "".join(page_blocks(f'<{tag} class="{names}"><p>text</{tag}>')) == "text"
    chapters = '<h2 id="related-work">a</h2><section id="social-history"><p>b</section><h3 class="notice">c</h3>'
    left_out = '<div class="box related-posts">x</div><div id="sidebar">x</div><div class="cookie_notice">x</div>'
    assert page_blocks(f"<article>{chapters}{left_out}</article>")[0] == "a\n\nb\n\nc"


def test_common_names_of_comments_and_sidebars_are_left_out():
    names = ["comments-section", "reader-comments", "user-comments", "comment-thread", "post-comments", "article-sidebar", "comments", "right-sidebar-inner"]
    for name in names:
        assert page_blocks(f'<article><p>text<div class="x {name}"><p>gone</div></article>')[0] == "text", name
    for name in ("commentary", "no-comments-yet", "sidebar-free", "with-sidebar", "commented"):
        assert page_blocks(f'<article><p>text<div class="{name}"><p>stays</div></article>')[0] == "text\n\nstays", name


def test_host_templates_are_removed(spark):
    """Without an article, text that pages of a host share goes and what is unique stays."""
    top, end = "Welcome to the daily collection of things to read, every day anew", "All rights reserved by the people who wrote this collection for you"
    page = lambda i, body: f"<div>{top} {i}</div><div>{body}</div><div>{end}</div>"
    rows = [(i, f"https://a.example/{i}", page(i, f"story{i}é " * 20 + f"end{i}"), "x") for i in range(5)]
    rows += [(9, "https://b.example/9", page(9, "alone"), "x"), (10, None, None, "x"), (10, None, None, "x"), (None, "bad url", "<p>hi", "x")]
    found = [(r.page_id, r.text) for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()]
    texts = dict(found)
    assert len(found) == len(rows)
    for i in range(5):
        assert texts[i] == f"{i}\n\n" + f"story{i}é " * 20 + f"end{i}"
    assert texts[9] == f"{top} 9\n\nalone\n\n{end}" and texts[10] == "" and texts[None] == "hi"


def test_copies_and_quotes_keep_their_text(spark):
    """Only what recurs on much of a host goes: not a page under two addresses, a quoted passage, or pages without a host."""
    top, quote = "Welcome to the daily collection of things to read, every day anew", "This passage of some length stands on its own page and is quoted on another"
    body = lambda i: " ".join(f"word{i}x{k}" for k in range(20))
    rows = [(i, f"https://a.example/{i}", f"<p>{top}<p>{body(i)}" + f"<p>{quote}" * (i < 2)) for i in range(6)]
    rows += [(10 + i, f"https://a.example/0?print={i}", rows[0][2]) for i in range(9)]
    rows += [(20 + i, f"https://b.example/{i}", f"<p>{body(20)}") for i in range(4)]
    rows += [(30 + i, "no address", f"<p>{top}<p>{i}") for i in range(4)]
    texts = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = {i: body(i) + f"\n\n{quote}" * (i < 2) for i in range(6)}
    expected |= {10 + i: expected[0] for i in range(9)} | {20 + i: body(20) for i in range(4)} | {30 + i: f"{top}\n\n{i}" for i in range(4)}
    assert texts == expected


def test_unmarked_notices_in_articles_are_removed(spark):
    """Articles are compared too: a notice in each of them goes, a quoted passage and versions of one article stay."""
    notice, quote = "Sign up for our weekly letter and get the best stories first of all", "This passage of some length stands in its own article and is quoted in another"
    body = lambda i: " ".join(f"word{i}x{k}" for k in range(30))
    page = lambda *blocks: "<nav>menu</nav><article>" + "".join(f"<p>{b}</p>" for b in blocks) + "</article>"
    rows = [(i, f"https://a.example/{i}", page(body(i), notice, *[quote] * (i < 2), f"{notice} {i}", f"end {i}")) for i in range(5)]
    rows += [(10 + i, f"https://b.example/{i}", page(body(10), f"version {i}")) for i in range(4)]
    texts = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = {i: "\n\n".join([body(i), *[quote] * (i < 2), f"{notice} {i}", f"end {i}"]) for i in range(5)}
    assert texts == expected | {10 + i: f"{body(10)}\n\nversion {i}" for i in range(4)}


def test_tables(spark, data_root):
    """Against a plain cut of the article in these pages, which holds only headings and paragraphs."""
    for folder in ("sf0.01", "odd"):
        source = {r.page_id: r.html or "" for r in spark.read.parquet(f"{data_root}/{folder}/pages.parquet").collect()}
        rows = jobs.page_texts(spark, f"{data_root}/{folder}").collect()
        assert len(rows) == len(source)
        for r in rows:
            inner = source[r.page_id].partition("<article>")[2].partition("</article>")[0]
            blocks = [" ".join(html.unescape(re.sub("<[^>]*>?", " " , b)).split()) for b in re.split("</?(?:p|h[1-6])>", inner)]
            assert r.text == "\n\n".join(b for b in blocks if b) and r.n_chars == len(r.text)
