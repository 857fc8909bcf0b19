"""Main texts of made-up pages: markup left open, named parts, and parts that only a site's tree tells apart."""

import time

import pytest
from pyspark.sql import functions as F

from eventlytics.llm.page_text import Page, main_texts, repeated_branches

PAGE = "page_id long, url string, html string, text string, host int"


def extracted(spark, rows):
    return {r.page_id: r.text for r in main_texts(spark.createDataFrame([(*row, "x", 1) for row in rows], PAGE)).collect()}


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("plain &amp; <b>bold</b> 1 < 2", "plain & bold 1 < 2"),
    ("<p>One <b>two</b><script>x = '</p>'</script> three<p>a<br>b<ul><li>c<li>d</ul>", "One two three\n\na b\n\nc\n\nd"),
    ("<title>t</title><header><h1>Site</h1></header><div class=post><div class='post-header'><h1>T</h1></div>x</div><footer>f</footer>", "T\n\nx"),
    ("<body class='has-sidebar cookie-on'><div id=cookieNotice>n</div><form><main><p>a</form>", "a"),
    ("<div class='sidebar-right'>s<article><header><h1>T</h1></header><p>x</p><aside>y</aside><div class=comments><article><h1>r</h1></article></div></article></div>z", "T\n\nx"),
    ("<div><a>a</a> <a>b</a> <a>c</a></div><select><option>A<option>B</select><p>text", "text"),
    ("<p>kept<!-- dropped <p> --> too<style>p{}</style></p><script>never closed <p>x", "kept too"),
    ('<p title="a > b">x<a href=\'>\'>y</a>', "xy"),
])
def test_text_of_a_page(html, text):
    assert Page(html).text(set()) == text


def test_time_grows_with_the_page():
    for part in ("<script>", "<a '", "<!--", "<div></span>", "<b><i><hr>", "<", "<p>", "</", "<li>", "<a b=\"x'>", "<i></b>"):
        start = time.perf_counter()
        Page(part * 40000).text({1})
        assert time.perf_counter() - start < 5


def site(host, n, article):
    """Pages whose parts have no telling names: a notice, the article and a closing line."""
    return [(f"http://{host}/{i}", f"<div>Our shop has moved, visit {i}.</div><div><p>{article(i)}</p><p>End {article(i)}</p></div><div><p>All rights</p></div>") for i in range(n)]


def test_branches_that_a_site_repeats_are_removed(spark):
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()
    rows = site("a.example.org", 12, lambda i: f"{words[i]} text") + site("b.example.org", 2, lambda i: f"{words[i]} text")
    rows += [("http://A.example.org/copy", rows[0][1])] * 40 + [(None, "<div>no address</div>"), ("http://[", None)]
    got = extracted(spark, [(i, *row) for i, row in enumerate(rows)])
    assert len(got) == len(rows)
    assert all(got[i] == f"{words[i]} text\n\nEnd {words[i]} text" for i in range(12))
    assert got[12].startswith("Our shop") and all(got[i] == got[0] for i in range(14, 54))
    assert got[54] == "no address" and got[55] == ""


def test_a_copied_article_stays(spark):
    rows = [("s", f"<div><article><p>One text.</p></article></div><div>{x}</div>") for x in "abcdefgh"] + [("t", "<div><p>One text.</p></div>")] * 9
    trees = repeated_branches(spark.createDataFrame(rows, "host string, html string"))
    assert {r.host for r in trees.collect()} == set()
    assert Page(rows[0][1]).text(set(Page(rows[0][1]).nodes)) == "One text."
    assert trees.where(F.lit(False)).count() == 0 and extracted(spark, []) == {}
