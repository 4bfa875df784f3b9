import itertools
import random

import pytest
from visitlens.llm import page_text

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p><article>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- <p>old</p> -->
<div class='top-ad' data-x=">">Buy<div>now</div></div><article><h1>Head &amp; line</h1><p><b>One<br>two&nbsp;
 three</b> f<i>ou</i>r.<p>Five <button>Share</button>six &lt;tag&gt; 7 < 8.<p class=ad>Deal<p>Nine<aside>Side</aside>
<ul><li>Item<li class="promo">Offer<li>Last</ul><section id="comments"><article>Reader says</article></section></article>
<form><label>Mail</label></form><p>After</p><footer>&copy; Site</footer>"""


def texts(html):
    lines, marks = page_text.page_lines(html)
    return [line for line, mark in zip(lines, marks) if mark == (page_text.INSIDE if page_text.INSIDE in marks else page_text.OUTSIDE)]


def test_lines_of_an_article():
    assert texts(ARTICLE) == ["Head & line", "One two three four.", "Five six <tag> 7 < 8.", "Nine", "Item", "Last"]


@pytest.mark.parametrize(("html", "want"), [
    ("", []), ("plain text", ["plain text"]), ("<p>a<p>b", ["a", "b"]), ("<p>open <a href='x", ["open"]), ("<script>never closed <p>x", []),
    ("<" * 50_000, ["<" * 50_000]), ("<a " * 50_000, []), ("<div>" * 50_000 + "x", ["x"]), ('<p title="a>b">c</p>', ["c"]), ("<main>in</main>out", ["in"])])
def test_damaged_and_very_long_pages(html, want):
    assert texts(html) == want


def longest(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, j in itertools.product(range(len(a)), range(len(b))):
        table[i + 1][j + 1] = table[i][j] + 1 if a[i] == b[j] else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


@pytest.mark.parametrize("limit", [1 << 28, 40])
def test_common_lines_are_a_longest_common_subsequence(limit):
    rng = random.Random(limit)
    for _ in range(300):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(25))] for _ in range(2))
        places = page_text.common_lines(a, b, limit)
        rest = iter(b)
        assert places == sorted(set(places)) and all(a[i] in rest for i in places) and len(places) == longest(a, b)


def test_pages_without_article_marks_lose_what_the_nearest_page_repeats(spark):
    def page(*body):
        return "<div>Shop of things</div>" + "".join(f"<div>{b}</div>" for b in body) + "<div>All rights reserved</div>"

    pages = [
        (1, "http://a.example/blog/1", page("first text", "more")), (2, "http://A.example/blog/2?x=1", page("second text")),
        (3, "https://a.example/blog/2/", page("second text")), (4, "http://b.example/", page("alone")), (5, None, page("no address")),
        (6, "http://a.example/blog/9", None), (6, "http://a.example/zoo", ""), (7, "http://c.example/1", "<article><p>same</p></article>"),
        (8, "http://c.example/2", "<article><p>same</p></article>")]
    table = spark.createDataFrame([(*p, "x", 1) for p in pages], "page_id bigint, url string, html string, text string, place int")
    got = sorted((r.page_id, r.text) for r in page_text.main_text(table).collect())
    template = ["Shop of things", "All rights reserved"]
    assert got == [(1, "first text\n\nmore"), (2, "second text"), (3, "second text"), (4, "\n\n".join([template[0], "alone", template[1]])),
                   (5, "\n\n".join([template[0], "no address", template[1]])), (6, ""), (6, ""), (7, "same"), (8, "same")]
    assert page_text.main_text(table.limit(0)).count() == 0
