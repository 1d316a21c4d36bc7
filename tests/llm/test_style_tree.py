"""Main texts of pages made up for the tests."""

import time

import pytest

from grantscape.llm.style_tree import main_text, parse

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var a = "<p>no</p>";</script></head><body><header>Site</header><nav><ul><li>Menu</li></ul></nav>
<div class="cookie-notice">We use cookies</div><article><header><h1>Head {n}</h1></header><p>First <b>bold</b>ly &amp; plain{n}.<br>Next&nbsp; line<p>Second\n\t paragraph {n}</p><!-- <p>no</p> -->
<ul><li>One {n}<li>Two {n}</ul><form><input name=q>Search</form><div class='ad'>Buy</div></article><section id="comments"><p>Nice!</p></section><aside>Also</aside><footer>&copy; Us</footer></body></html>"""


def texts(spark, rows, **options):
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    return sorted(((r.page_id, r.text) for r in main_text(pages, **options).collect()), key=str)


def test_article_without_what_surrounds_it(spark):
    rows = [(i, f"http://a.org/{i}", PAGE.format(n=i)) for i in range(6)]
    expected = [(i, f"Head {i}\nFirst boldly & plain{i}. Next line\nSecond paragraph {i}\nOne {i}\nTwo {i}") for i in range(6)]
    assert texts(spark, rows) == expected


def test_unnamed_boilerplate_goes_by_its_entropy(spark):
    page = lambda i: f"<body><div class=x>Always the same</div><div class=y><p>Text {i}</p><p>More</p></div><div class=z>Same again</div></body>"
    rows = [(i, f"http://b.org/{i}", page(i)) for i in range(8)] + [(100 + i, "http://copies.org/", page(1)) for i in range(5)]
    found = dict(texts(spark, rows))
    assert all(found[i] == f"Text {i}\nMore" for i in range(8))
    assert found[100] == "Always the same\nText 1\nMore\nSame again"  # equal pages say nothing about what a site repeats


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "x", ""), (3, "http://a.org", "just text &lt;b&gt; &#233;"), (3, "http://a.org", "just text &lt;b&gt; &#233;"), (None, "http://c.org", "<p>cut off <b"), (5, "http://d.org", "<p>a</p></div></b><p>b"),
            (6, "http://e.org", "<script>never closed <p>x</p>"), (7, "http://f.org", "<p>" + "long " * 100_000)]
    assert texts(spark, rows) == sorted([(1, ""), (2, ""), (3, "just text <b> é"), (3, "just text <b> é"), (None, "cut off <b"), (5, "a\nb"), (6, ""), (7, ("long " * 100_000).strip())], key=str)
    assert texts(spark, []) == []


def test_span_that_names_itself_noise():
    assert [x.text for x in parse('<p>a <span class="ad">no</span> b <span class="k">c</span></p>')] == ["a", "b c"]


def test_names_of_what_holds_the_article_do_not_remove_it():
    found = lambda page: [x.text for x in parse(page)]
    article = "<article class='post has-comments'><p>The text</p><div class='social-share'>Share</div></article>"
    assert found(f"<html class=widgets><body class='right-sidebar menu'>{article}<div class=sidebar>Also</div></body>") == ["The text"]
    assert found(f"<body>Us<form><div id=search>{article}</div></form></body>") == ["The text"]
    assert found("<body><div class='with-sidebar'>The text</div><div class='sidebar'>Also</div></body>") == ["The text"]
    assert found("<body><div>The text of the page</div><div class=related><article>Another</article></div></body>") == ["The text of the page"]
    assert found(f"<body>{article}<div id=comments><article>A comment longer than the text</article></div></body>") == ["The text"]


@pytest.mark.parametrize("holder", ["article", "div"])
def test_edited_copies_keep_their_text(spark, holder):
    lines = [f"Paragraph {i} of an article that a site prints more than once." for i in range(10)]
    page = lambda lines, title: f"<body><{holder}><h1>{title}</h1>" + "".join(f"<p>{x}</p>" for x in lines) + f"</{holder}></body>"
    versions = [("News", lines), ("News", [*lines[:4], "An edited paragraph.", *lines[5:]]), ("News: print", lines)]
    rows = [(i, "http://a.org/", page(x, title)) for i, (title, x) in enumerate(versions)]
    assert texts(spark, rows) == [(i, "\n".join([title, *x])) for i, (title, x) in enumerate(versions)]
    assert texts(spark, rows[:2]) == [(i, "\n".join([title, *x])) for i, (title, x) in enumerate(versions[:2])]


def test_what_a_site_repeats_in_its_marked_articles(spark):
    page = lambda i: f"<body><article><h2>Results</h2><p>Text {i}</p><div class=x><p>Follow us for more</p><p>Call us</p></div><p>End {i}</p></article></body>"
    assert texts(spark, [(i, f"http://a.org/{i}", page(i)) for i in range(8)]) == [(i, f"Results\nText {i}\nEnd {i}") for i in range(8)]


@pytest.mark.parametrize("part", ["<a ", "<a '", '<a ">" ', "<div>x", "<p>x</b>", "<!", "<!-- ", "<script", "</script", "<b class=ad>x", "<div><article>x", "<", "&amp", '<a href="', "<ul><li>x", "<x y='>'"])
@pytest.mark.parametrize("end", ["", ">", "</div>"])
def test_time_grows_with_length_alone(part, end):
    start = time.perf_counter()
    parse(part * (1_000_000 // len(part)) + end)
    assert time.perf_counter() - start < 5
