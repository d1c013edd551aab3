"""Main text of made-up pages."""

from __future__ import annotations

import random
import time
from itertools import product

from ledgerwatch.llm.main_text import extract_main_text, main_text, minimum_cut

PAGE = """<html><head><title>No</title></head><body><header><a href="/">Site</a><p>The finest site of all the sites that are</p></header>
<div id="cookie-notice">We use cookies, and more cookies, for all kinds of things that you may like.</div>
<aside class="sidebar"><p>A long paragraph beside the text, which goes on for a while and says nothing.</p></aside>
<main><article><header><h1>Title</h1></header><p>One &amp; two<br>lines&nbsp;of
text.<p>Ok.</p><div class="ad">Buy this now, it is cheap and good for everyone in the house.</div>
<script>var x = "<p>no</p>";</script><ul><li>item</li></ul><form><label>Name</label></form></article>
<section id="comments"><article class="comment"><p>I liked this text very much, it was a good read for all of us.</p></article></section>
</main><footer>&copy; Site</footer></body></html>"""


def test_article_without_the_rest():
    assert main_text(PAGE) == "Title\n\nOne & two lines of text.\n\nOk.\n\nitem"


def test_page_without_hints():
    body = "Plain words of a page that names none of its parts, but has quite a few of them. " * 3
    page = f"<div><a href=1>Home</a> <a href=2>News</a></div><div><p>{body}</p><p>Short.</p></div><div><a href=3>Imprint</a></div>"
    assert main_text(page) == f"{body.strip()}\n\nShort."


def test_wrappers_named_like_boilerplate_keep_the_article():
    text = "A long enough paragraph of the article itself, which must not get lost. " * 3
    for wrapper in ("layout has-sidebar", "content tracking-wide", "page-sidebar-right"):
        assert main_text(f'<body><div class="{wrapper}"><article><p>{text}</p></article></div></body>') == text.strip()
    for wrapper in ("layout has-sidebar", "content tracking-wide"):
        assert main_text(f'<body><div class="{wrapper}"><p>{text}</p></div></body>') == text.strip()
    for wrapper in ("comments", "related-posts", "cookie-notice content"):
        assert main_text(f'<body><div class="{wrapper}"><div><p>{text}</p></div></div></body>') == ""
    assert main_text(f'<body><div class="comments"><article><p>{text}</p></article></div></body>') == ""


def test_head_without_end_tag():
    text = "Words of a page whose head is never closed, as the standard allows. " * 3
    for start in ("<body><p>", "<p>", "<body>", ""):
        page = f"<html><head><meta charset=utf-8><title>No</title><noscript><img src=x></noscript><style>p {{}}</style>\n{start}{text}"
        assert main_text(page) == text.strip()


def test_break_hints_and_formulas_stay_inside_their_line():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>"
    assert main_text(f"<article><p>super<wbr>cali is {formula} here</p></article>") == "supercali is x=2 here"


def test_long_pages_take_time_in_proportion():
    """Each took minutes when every block looked at all open elements or all other blocks."""
    text = "word of the text here and more " * 30
    start = time.monotonic()
    assert main_text(f"<p>{text}</p><div><a href=1>{'link ' * 8}</a></div>" * 4000).count("word") == 4000 * 30
    assert main_text("<div>" * 50_000 + text) == text.strip()
    main_text("<div>word " * 50_000 + "</span>" * 50_000)
    assert time.monotonic() - start < 30


def test_cut_of_long_chains_is_the_cheapest():
    pick = random.Random(1)
    for _ in range(200):
        n = pick.randint(1, 9)
        costs = [(pick.random() * 3, pick.random() * 3) for _ in range(n)]
        edges = [(i, i + 1, pick.random() * 2) for i in range(n - 1)] + [(i, pick.randrange(n), pick.random()) for i in range(n) if n > 1]
        edges = [e for e in edges if e[0] != e[1]]

        def price(labels):
            return sum(c[not x] for c, x in zip(costs, labels)) + sum(w for a, b, w in edges if labels[a] != labels[b])

        assert price(minimum_cut(costs, edges)) < min(map(price, product([True, False], repeat=n))) + 1e-6


def test_cut_is_the_cheapest_labelling():
    costs = [(1.0, 3.0), (2.0, 0.5), (0.2, 4.0), (5.0, 1.0)]
    edges = [(0, 1, 1.0), (1, 2, 1.5), (2, 3, 0.5), (0, 3, 0.7)]

    def price(labels):
        return sum(c[not x] for c, x in zip(costs, labels)) + sum(w for a, b, w in edges if labels[a] != labels[b])

    assert price(minimum_cut(costs, edges)) == min(map(price, product([True, False], repeat=4)))


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (None, "u", "<article><p>a"), (3, "u", "<article>" + "<p>word</p>" * 20_000), (3, "u", "</p></div><<<>&#xZZ;")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = [tuple(r) for r in extract_main_text(pages).collect()]
    assert found[0] == (1, "u", "", 0) and found[1] == (2, None, "", 0) and found[2] == (None, "u", "a", 1)
    assert found[3][3] == 20_000 * 6 - 2 and len(found) == 5
    assert extract_main_text(pages.limit(0)).count() == 0
