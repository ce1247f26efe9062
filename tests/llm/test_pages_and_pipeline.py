"""Main text of made-up pages, and the pipeline's stages on small rows."""

from __future__ import annotations

import corpus_pipeline
from tidepool.llm.html import extract_text, main_text
from tidepool.session import read_table


def test_article_without_its_surroundings():
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a>menu</a></nav><div class="ad">buy</div>
    <article><h1>Title  &amp; more</h1><p><b>One<br>two <i>th</i>ree<p>caf&eacute;</p><div class="comments">me too</div>
    <form><button>send</button></form></article><footer>f</footer>"""
    assert main_text(page, None) == "Title & more One two three café"
    assert main_text("plain &lt;text", None) == "plain <text"
    assert [main_text(x, None) for x in (None, "", "<", "<!-- x", "<p></p></div>", "<![foo x]]>")][:2] == ["", ""]


def test_text_that_a_site_repeats_goes(spark):
    html = "<body><div class='a'>Read our other pages here</div><div class='b'>Story {0} tells of {0}</div></body>"
    rows = [(k, "http://x.example/p", html.format(f"thing{k}")) for k in range(12)]
    rows += [(50, None, None), (51, "http://y.example", ""), (52, "http://y.example", "<p>Only page</p>"), (None, "bad url", "<p>x</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'z' host", "1 importance")
    found = {r.page_id: r for r in extract_text(pages).collect()}
    assert found[3].text == "Story thing3 tells of thing3" and found[3].n_chars == 28
    assert (found[50].text, found[51].text, found[52].text, found[None].text) == ("", "", "Only page", "x")
    assert extract_text(pages.limit(0)).count() == 0


def test_recurring_parts_of_articles_stay(spark):
    """Made-up recipes: equal headings on every page, one page stored twice, and a menu that the site repeats."""
    page = "<body><div>All our recipes</div>{}</body>"
    recipe = "<article><h2>Ingredients</h2><table><tr><td>salt<td>dish {0}</table><h2>Method</h2><p>Cook dish {0} slowly.</p>{1}</article>"
    rows = [(k, "http://r.example/p", page.format(recipe.format(k, "<ul class='tips'><li>Serve hot</ul>" if k == 0 else ""))) for k in range(8)]
    rows.append((8, *rows[0][1:]))
    plain = "<div class='story'><p>Tale {0} is told.</p></div><div class='hint'>{1}</div>"
    rows += [(k, "http://s.example/p", page.format(plain.format(k % 10, "Rare" if k == 20 else ""))) for k in range(20, 30)]
    rows += [(k, "http://s.example/p", rows[9][2]) for k in range(30, 60)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == found[8] == "Ingredients salt dish 0 Method Cook dish 0 slowly. Serve hot"
    assert found[5] == "Ingredients salt dish 5 Method Cook dish 5 slowly."
    assert found[20] == found[40] == "Tale 0 is told. Rare" and found[25] == "Tale 5 is told."


def test_names_do_not_hide_the_story():
    """Made-up pages whose layouts and headings are named like side matter."""
    story = "A long story about what happened on this page only."
    for page in (
        f"<div class='layout has-sidebar'><article>{story}</article></div><footer>f</footer>",
        f"<form><nav>menu</nav><article>{story}</article><footer>{story * 3}</footer></form>",
        f"<div class='widget'>{story}</div><aside><article>teaser</article></aside>",
        f"<head><title>t</title><form><p>{story}</form>",
    ):
        assert main_text(page, None) == story
    named = "<article><h2 id='search-results'>Results</h2><section id='related-work'>Others</section><div class='comments'>me too</div></article>"
    assert main_text(named, None) == "Results Others"
    assert main_text(f"<div>{story}</div><article>one</article><article>two</article>", None).startswith(story)


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, sf001), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        assert 0.85 * before < docs.count() <= before, name
    assert corpus_pipeline.to_pieces(spark, docs, sf001).where("n_pieces > 0").count() > 0.7 * before


def test_one_of_each_copy_stays_where_ids_repeat(spark, sf001):
    """Made-up rows as after a load that ran twice."""
    one, two, three = (" ".join(f"{letter}{k}" for k in range(40)) for letter in "abc")
    rows = [(7, one), (3, one), (7, two), (5, three), (5, three), (None, one)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, _row string")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        left = {(r.doc_id, r.text) for r in stage(spark, docs, sf001).collect()}
        assert left == {(3, one), (7, two), (5, three), (None, one)}
        for rows in (docs, corpus_pipeline.written(docs, "copies")):
            assert stage(spark, rows, sf001).count() == 4
            assert stage(spark, rows, sf001).columns == docs.columns


def test_stages_on_odd_rows(spark, odd_docs, no_docs, sf001):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, sf001).count()
