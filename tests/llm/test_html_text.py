"""Main-text extraction on whole sample pages, on small made-up pages, and its marginals against all labellings."""

import html
import itertools
import re

import numpy as np
import pytest

from loadlens.llm import html_text
from loadlens.llm.html_text import Forest, Model, Page


@pytest.fixture(scope="module")
def model(spark, data_root):
    return html_text.train(spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet")))


def texts(model, *pages):
    parsed = [Page(p) for p in pages]
    forest = Forest.of(parsed)
    main = model.marginals(forest, forest.features())[0] >= 0.5
    return [p.text(m) for p, m in zip(parsed, np.split(main, np.cumsum([len(p.parent) for p in parsed])[:-1]))]


def test_sample_pages_give_their_whole_articles(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").collect()
    got = {r.page_id: r for r in html_text.main_texts(spark, small_dir).collect()}
    assert len(got) == len(pages)
    for page in pages:
        article = re.search(r"<article>(.*)</article>", page.html, re.S)[1]
        want = re.sub(r"[\x20\x09-\x0D]+", " ", html.unescape(re.sub(r"<[^>]+>", " ", article))).strip(" ")
        assert (got[page.page_id].url, got[page.page_id].text, got[page.page_id].n_chars) == (page.url, want, len(want))


def test_parts_around_and_inside_an_article_are_left_out(model):
    around = """<html><head><title>No</title><style>p{}</style></head><body><header><h1>Site name</h1></header>
        <div id="cookie-notice"><p>We use cookies, as you know. Please accept them all.</p></div>
        <div class="sidebar"><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></div>
        <div id="content"><h1>A  title</h1><p>First &lt;long&gt; para<b>graph</b>,\n with <a href=z>a link</a> in it. It goes on.</p>
        <script>if (a</p> b) "<p>No</p>"</script><!-- <p>No</p> --><form><label>Name</label><input></form><p>Second.</p>
        <section class="comments"><h2>Comments</h2><p>I liked this text very much, thank you. It is great.</p></section></div>
        <footer>&copy; nobody</footer></body></html>"""
    inside = """<article><h1>T</h1><p>One.<aside>not this</aside><ul><li>Two<li>three</ul><div class='share-buttons'>Share</div>
        <div id=comments><article class=comment><p>A reader says long things here, with care. Really.</p></article></div></article>"""
    assert texts(model, around, inside) == ["A title First <long> paragraph, with a link in it. It goes on. Second.", "T One. Two three"]


def test_odd_pages_have_a_defined_text(model):
    assert texts(model, "", "just text", "a < b", "<p>cut <b", "<!-- never closed <p>x</p>", "<script>x", "</div></p>") == [
        "", "just text", "a < b", "cut <b", "", "", ""]


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(4)
    parent = np.array([-1, 0, 0, 1, 1, 3, 2, -1])
    forest = Forest(parent, np.zeros(8, int), rng.integers(0, 3, 8), np.zeros((8, 3), int))
    forest.tag = np.arange(8)
    model = Model(rng.normal(size=html_text.N_FEATURES), rng.normal(size=(3, 2, 2)))
    features = forest.features()
    total, main, pairs = 0.0, np.zeros(8), np.zeros((8, 2, 2))
    for states in itertools.product((0, 1), repeat=8):
        score = sum(s * model.nodes[f].sum() for s, f in zip(states, features))
        score += sum(model.edges[forest.cue[v], states[p], states[v]] for v, p in enumerate(parent) if p >= 0)
        total += np.exp(score)
        main += np.exp(score) * np.array(states)
        for v, p in enumerate(parent):
            if p >= 0:
                pairs[v, states[p], states[v]] += np.exp(score)
    got = model.marginals(forest, features)
    assert np.allclose(got[0], main / total) and np.allclose(got[1], pairs / total)


def test_unusual_rows_are_kept(spark, model):
    long = "<article>" + "<p>one more paragraph, with some words.</p>" * 50_000 + "</article>"
    rows = [(1, "u", None, "a"), (1, "u", None, "a"), (None, None, "", "b"), (2, "v", "<div>" * 5000 + "<p>deep, but a text. It is.", "c"), (3, "w", long, "d")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = html_text.extract_text(pages, model).collect()
    assert sorted((r.page_id or 0, r.n_chars > 0) for r in got) == [(0, False), (1, False), (1, False), (2, True), (3, True)]
    assert max(r.n_chars for r in got) == len("one more paragraph, with some words. ") * 50_000 - 1
    assert html_text.extract_text(pages.limit(0), html_text.train(pages.limit(0))).count() == 0
