"""Main text of made-up pages and of the table's pages."""

from __future__ import annotations

import html
import re
import time

from ledgerspark.llm.page_text import extract_main_text, main_text

LONG = "This invented paragraph has enough words to look like the running text of a page, nothing more."


def test_article_without_what_stands_around_and_in_it():
    page = f"""<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="cookie notice">{LONG}</div>
    <main><article><h1>Head &amp;&nbsp;line</h1><p>One <b>bold</b>ly
    said<br>line.<script>if (a < b) "</p>"</script><p>{LONG} <a href=x>link</a><div class="ad">{LONG}</div>
    <form><label>{LONG}</label></form><p>End &lt;b&gt;.<section id="comments"><p>{LONG}</p></section></article></main>
    <aside>{LONG}</aside><footer>&copy; {LONG}</footer></body></html>"""
    assert main_text(page) == f"Head & line One boldly said line. {LONG} link End <b>."


def test_page_without_article_goes_by_words_and_links():
    page = f"<div><a href=1>One</a><div><a href=2>Two</a></div></div><div>Title</div><div>{LONG}</div><div>{LONG}</div><div><a href=3>More</a></div>"
    assert main_text(page) == f"Title {LONG} {LONG}"


def test_elements_without_end_tag():
    page = f"<head><title>T</title><body><article><p class=ad>{LONG}<br>{LONG}<p>One<p>Two</article>"
    assert main_text(page) == "One Two"


def test_long_text_outside_teasers_and_comments():
    teaser, comment = "<article><h3>Other</h3></article>", f"<article class='comment-body'><p>{LONG}</p></article>"
    page = f"<div><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div>"
    assert main_text(f"{page}<aside>{teaser}</aside>") == f"Title {LONG} {LONG}"
    assert main_text(page + comment * 9) == f"Title {LONG} {LONG}"
    assert f"Title {LONG} {LONG}" in main_text(page + teaser * 9)


def test_names_of_a_layout():
    text = f"<h1>Title</h1><p>{LONG}</p>"
    for page in (
        f"<div id=page class=has-sidebar><div>{text}</div></div>",
        f"<main class='content no-sidebar'>{text}</main>",
        f"<div class=sidebar><main class=comments>{text}</main></div>",
        f"<article class='post has-comments tags'>{text}</article>",
        f"<div class='sidebar right'><article>{text}</article></div>",
        f"<article>{text}</article><div class=sidebar><article>{LONG[:40]}</article></div>",
        f"<article>{text}</article><div id=comments><article>{LONG} {LONG}</article></div>",
    ):
        assert main_text(page) == f"Title {LONG}", page


def test_lists_tables_and_headlines_are_kept():
    parts = "<ul><li>Two eggs<li>Salt</ul><table><tr><th>Year<th>Sales<tr><td>2020<td>5</table>"
    words = "Two eggs Salt Year Sales 2020 5"
    menu = "<ul><li><a href=/>Home</a><li><a href=/x>News</a></ul>"
    assert main_text(f"{menu}<div><h1>Title</h1><p>{LONG}</p>{parts}<p>{LONG}</p></div>{menu}") == f"Title {LONG} {words} {LONG}"
    assert main_text(f"{menu}<div><p>{LONG}</p>{parts}</div>{menu}") == f"{LONG} {words}"
    links = "<ul><li><a href=a>One</a><li><a href=b>Two words</a><li><a href=c>Some more words than before</a></ul>"
    assert main_text(f"<article><p>{LONG}</p>{links}</article>") == f"{LONG} One Two words Some more words than before"
    for header in ("<header><h1>Head line</h1></header>", "<div class=post-header><h1>Head line</h1></div>"):
        assert main_text(f"<header>Site</header><article>{header}<p>{LONG}</p></article>") == f"Head line {LONG}"


def test_names_of_comments_and_adverts():
    for name in ("class=commentlist", "id=userComments", "class=advertising", "class=adsbygoogle", "class='comments-area'"):
        assert main_text(f"<article><p>{LONG}</p><div {name}><p>{LONG}</p></div></article>") == LONG, name
        assert main_text(f"<div><p>{LONG}</p></div><div {name}><p>{LONG}</p></div>") == LONG, name


def test_a_name_does_not_hide_the_only_text():
    assert main_text(f"<nav>Menu</nav><div class=legal><h1>Terms</h1><p>{LONG}</p><p>{LONG}</p></div>") == f"Terms {LONG} {LONG}"
    assert main_text(f"<div class=cookies><p>{LONG}</p></div>") == ""


def test_time_grows_with_the_page_and_not_with_its_nesting():
    start = time.perf_counter()
    assert main_text("<div>x</b>" * 100_000 + "</div>" * 50_000 + "<article>end</article>").endswith("end")
    assert time.perf_counter() - start < 15


def test_head_without_end_tag():
    head = "<!doctype html><head><meta charset=utf-8><title>T</title><script>x</script>"
    assert main_text(f"{head}<article><p>text") == "text"
    for page in (f"<a href=/>Home</a><div>{LONG}</div>", LONG):
        assert main_text(head + page) == main_text(f"{head}</head><body>{page}</body>") != ""


def test_odd_pages():
    assert [main_text(x) for x in (None, "", "<", "<p>", "<!-- x", "<article>a", "</p></article>")] == ["", "", "", "", "", "a", ""]
    deep = "<div>" * 5000 + "<article>x</article>"
    assert main_text(deep) == "x"
    assert main_text("<article>" + "<p>word " * 50_000).count("word") == 50_000


def test_table_pages_keep_every_article_block(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
    rows = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert len(rows) == pages.count()
    for page in pages.collect():
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        blocks = re.sub("</?b>", "", article)
        assert rows[page.page_id].text == " ".join(html.unescape(re.sub("<[^>]*>", " ", blocks)).split())
        assert rows[page.page_id].n_chars == len(rows[page.page_id].text) and rows[page.page_id].url == page.url
