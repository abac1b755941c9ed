"""Main text extraction on pages written for the tests."""

import random

import numpy as np

from paddock.llm import html_text as h


def text(page):
    return h.main_texts([page])[0]


def test_article_without_its_surroundings():
    page = """<!DOCTYPE html><html class="has-sidebar"><head><title>T</title><style>p{}</style>
    <script>var t="</p><article>";</script></head><body class="menu-open"><header>Site</header>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>gone</p> --><div class="ad">Buy</div>
    <article><h1>Title &amp; more</h1><p><b>One<br>two  <i>th</i>ree.<br><p>Next&nbsp;&lt;p&gt;
    <aside>Aside</aside><p class="cookie-notice">We use<p>After</p><form>Name <input></form>
    <table><tr><td>a</td><td>b</td></tr></table>x &lt 3 &am</article>
    <div id="comments"><article class="comment"><p>Nice</p></article></div>
    <footer>&copy; me</footer></body></html>"""
    assert text(page) == ("Title & more\n\nOne two three.\n\nNext <p>\n\nAfter\n\na b\n\nx < 3 &am")


def test_wrappers_around_the_article_do_not_hide_it():
    story = "<article><h1>Title</h1><p>The story goes on for a while.</p><form>Name</form></article>"
    around = """<aside>Aside</aside><div class="sidebar"><article>Teaser</article></div>
    <div class="related-posts"><article>Another long story that is related to this one, and more
    of it</article></div><div id="comments"><article class="comment">Nice</article></div>"""
    want = "Title\n\nThe story goes on for a while."
    for start, end in [('<div class="content-sidebar-wrap">', "</div>"),
                       ('<div class="has-sidebar">', "</div>"), ("<form id=page>", "</form>"),
                       ('<div class="sidebar-right"><div id="nav-open">', "</div></div>"),
                       ('<form class="menu-form"><main class="x">', "</main></form>"), ("", "")]:
        assert text(f"<body><p>Left over</p>{start}{story}{around}{end}<footer>F</footer>") == want
    assert text('<div class="has-sidebar"><main><p>Text</p></main></div>') == "Text"
    assert text("<form><nav>Menu</nav><div>Text</div></form>") == "Text"
    assert text('<article>Text of the page</article><div class="promo"><article>Buy</article></div>'
                ) == "Text of the page"
    assert text('<div class="ad">Buy</div><form>Search</form>') == ""


def test_odd_pages():
    assert h.main_texts([None, "", "plain  text", "<p>cut off<p cla", "a < b <3 <p>c"]) == [
        "", "", "plain text", "cut off", "a < b <3\n\nc"]
    assert text("<article>" + "<div>" * 5000 + "deep") == "deep"
    assert text("<article><p title='a>b\"'>in</p><p title=\"x>out</p></article>").startswith("in")
    assert len(text("<p>" + "word " * 300_000)) == 1_499_999


def test_shared_runs_by_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        streams = [np.array([rng.randrange(3) for _ in range(rng.randrange(0, 30))], np.int64)
                   for _ in range(6)]
        got = h.shared_runs(streams, run=4, pages=3)
        where = {}
        for i, s in enumerate(streams):
            for at in range(len(s) - 3):
                where.setdefault(tuple(s[at:at + 4]), set()).add(i)
        for s, covered in zip(streams, got):
            want = np.zeros(len(s) + 1, bool)
            for at in range(len(s) - 3):
                if len(where[tuple(s[at:at + 4])]) >= 3:
                    want[at:at + 4] = True
            assert covered.tolist() == want.tolist()


def test_repeated_blocks_go_from_pages_without_an_article():
    menu = "<div>Home News Sport Weather Travel About us Contact Help</div>"
    legal = "<div>All rights reserved by the owners of this small site since 1999</div>"
    own = [f"<div>Story {i} tells of {i * 7} things that happened in town {i} today</div>"
           for i in range(5)]
    assert h.main_texts([menu + o + legal for o in own]) == [o[5:-6] for o in own]


def test_boilerplate_is_found_across_partitions_and_batches(spark):
    menu = "<div>Home News Sport Weather Travel About us Contact Help</div>"
    rows = [(i, f"http://a.b/{i}", f"{menu if i % 10 == 0 else ''}<div>Story {i} tells of {i * 7} "
             f"things that happened in town {i} today</div>") for i in range(30)]
    # The same words on other hosts are no boilerplate, and neither are copies of one page.
    rows += [(100 + i, f"http://host{i}.c/", menu) for i in range(4)]
    rows += [(200 + i, "http://copies.d/", menu) for i in range(4)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 2)
    try:
        got = {r.page_id: r.text for r in h.extract(frame).collect()}
    finally:
        spark.conf.set(size, before)
    assert got == {i: page[page.rindex("<div>") + 5:-6] for i, _, page in rows}


def test_copies_of_an_article_stay(spark):
    page = "<nav>Menu</nav><article><p>" + "The same words again and again. " * 5 + "</p></article>"
    rows = [(i, "http://a.b/x" if i % 2 else None, page if i else None, "x") for i in range(9)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in h.extract(frame).collect()}
    assert got[0] == "" and all(got[i] == ("The same words again and again. " * 5).strip()
                                for i in range(1, 9))
    assert h.extract(frame.limit(0)).count() == 0


def test_generated_ids_and_styled_spans_are_text():
    page = """<article><h2 id="related-work">Related work</h2><h2 id="social-history">Social history</h2>
    <p id="notice-period">One month's notice.</p><p>Prices <span class="share">share</span> one trend.</p>
    <span hidden>secret</span><p class="advert">Buy now</p></article>"""
    assert h.main_texts([page]) == [
        "Related work\n\nSocial history\n\nOne month's notice.\n\nPrices share one trend."]


def test_suffix_array_finds_what_the_site_repeats_around_articles(spark):
    menu = "<nav>Home News Sport Weather Travel About us Contact Help</nav>"
    rows = [(i, f"http://{'a' if i < 40 else 'b'}.c/{i}", f"{menu if i < 42 else ''}<article>Home News "
             f"Sport Weather Travel About us Contact Help</article><footer>Page {i}</footer>")
            for i in range(60)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(7)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 4)
    try:
        got = {r.page_id: (r.text, r.site_words) for r in h.extract(frame).collect()}
    finally:
        spark.conf.set(size, before)
    text = "Home News Sport Weather Travel About us Contact Help"
    # The nine words of the menu and "Page", which follows it everywhere.
    assert got == {i: (text, 10 if i < 40 else 0) for i in range(60)}
