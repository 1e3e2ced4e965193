"""Language and quality models on held-out documents, page texts, and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tabshift.llm import language
from tabshift.llm.html_text import align, extract_texts, main_text, parse, slot_texts, tree
from tabshift.llm.language import fit_language, language_of, language_predictions
from tabshift.llm.quality import fit_quality, quality_of, quality_predictions

ROOT = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
PAGE = ("<html><head><title>t</title></head><body><div class='top'><a href='/'>Home</a></div><div class=c9><h1>T &lt;{0}&gt;</h1>"
        "<script>var a='</p>';</script><p>Long text that only page {0} has, {0} times over.<p>Second&nbsp; <i>it</i>alic"
        "<ul><li>one<li>two</ul><div class=zz>Accept our terms</div><div id=comments><p>first!</div></div><footer>f{0}</footer>")


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{ROOT}/documents.parquet").select("doc_id", "lang")
    rows = language_predictions(spark, ROOT).join(docs, "doc_id").where("held_out and lang is not null")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95


def test_rare_languages_are_learnt(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAIN_ROWS", 60)
    texts = {"en": "the weather of the town", "de": "das Wetter der kleinen Stadt", "el": "ο καιρός της πόλης"}
    rows = [(i, texts[lang] + f" {i}", lang) for i in range(3000) for lang in [("el" if i % 300 == 7 else "de" if i % 2 else "en")]]
    model = fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["de", "el", "en"]
    assert [model.predict(texts[lang])[0] for lang in texts] == list(texts)


def test_quality_of_held_out_documents(spark):
    labels = spark.read.parquet(f"{ROOT}/labels.parquet")
    rows = quality_predictions(spark, ROOT).join(labels, "doc_id").where("held_out")
    assert rows.agg(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.93


def test_models_of_odd_and_empty_tables(spark, odd_docs, no_docs):
    found = odd_docs.select("doc_id", language_of(F.col("text"), fit_language(odd_docs)).alias("f")).collect()
    assert {r["doc_id"] for r in found if r["f"]["lang"] == "und"} == {3, 4, 5}
    assert fit_language(no_docs) is None
    assert fit_quality(odd_docs, spark.createDataFrame([], "doc_id long, quality int")) is None
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 12)], "doc_id long, quality int")
    scores = odd_docs.select(quality_of(F.col("text"), fit_quality(odd_docs, labels)).alias("s")).collect()
    assert len(scores) == 12 and all(0 <= r["s"] <= 1 for r in scores)


def test_page_texts_leave_out_what_a_host_repeats(spark):
    rows = [(i, "http://A.example/x", PAGE.format(i)) for i in range(8)] + [(8, None, None), (9, "", ""), (10, "x", "plain <b>text")]
    texts = {r["page_id"]: r["text"] for r in extract_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(8):
        assert texts[i] == f"T <{i}>\nLong text that only page {i} has, {i} times over.\nSecond italic\none\ntwo"
    assert (texts[8], texts[9], texts[10]) == ("", "", "plain text")


def test_names_of_side_matter_never_discard_the_article():
    text = "<p>The article of this page, told in full.</p>"
    side = "<div class='site-footer'>Imprint</div><div id=comments><p>first!</p></div>"
    for wrapper in ("<body class='has-sidebar'>", "<div class='content comments-open'>", "<div style='overflow:hidden'>",
                    "<div aria-hidden=false>", "<div class=widget>", "<div class='has-header'>", "<div class=sidebar><article>",
                    "<main class=notice>", "<div class=widget><div class=notice>"):
        assert main_text(f"{wrapper}{text}{side}") == "The article of this page, told in full.", wrapper
    assert main_text(f"<div>{text}</div><div hidden>secret</div><div class=sidebar><article>Teaser</article></div>") \
        == "The article of this page, told in full."


def test_prose_beside_the_largest_container_is_kept():
    body = "<div class=body>" + "<p>A long paragraph of the article.</p>" * 40 + "</div>"
    for title in ("<h1>Title</h1><p>Lead</p>", "<div class=top><h1><a href=/1>Title</a></h1></div><div>Lead</div>",
                  "<header><h1>Title</h1></header><p>Lead"):
        found = main_text(f"<body><div class=links><a href=/>Home</a> | <a href=/b>News</a></div><div class=page>{title}{body}</div>")
        assert found.split("\n") == ["Title", "Lead"] + ["A long paragraph of the article."] * 40


def test_short_page_of_a_host_with_long_articles(spark):
    page = "<body><div class=page><h1>Title {0}</h1><p>Lead {0}</p><div class=body><p>{1}</p></div></div><div class=end>All rights reserved</div>"
    rows = [(i, "http://a.example/", page.format(i, f"Text {i}. " * (1 if i == 0 else 500))) for i in range(8)]
    texts = {r["page_id"]: r["text"] for r in extract_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[0] == "Title 0\nLead 0\nText 0."
    assert texts[3].startswith("Title 3\nLead 3\nText 3. Text 3.") and "rights" not in texts[3]


def test_copies_of_a_page_are_no_template(spark):
    copy = ("<body><div class=page><h1>Same</h1><div class=intro><p>An intro.</p></div><div class=body><p>The text of the copies, "
            "which is long enough.</p></div></div><footer>Made in {} ms</footer>")
    other = "<body><div class=page><h1>Other {0}</h1><p>Text of page {0}.</p></div><footer>Made in {0} ms</footer>"
    rows = [(i, "http://a.example/", (copy if i < 8 else other).format(i)) for i in range(12)]
    texts = {r["page_id"]: r["text"] for r in extract_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {texts[i] for i in range(8)} == {"Same\nAn intro.\nThe text of the copies, which is long enough."}
    assert texts[9] == "Other 9\nText of page 9."


def test_deeply_nested_page():
    assert main_text("<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>after") == "deep\nafter"
    nested = "<div>" * 150 + "deep" + "</div>" * 150
    assert main_text(f"<div><article><div>{nested}</div><p>after</article></div><p>outside") == "deep\nafter"
    assert main_text(f"<article><div>{nested}</div></div><p>after</article><p>outside") == "deep\nafter"


def test_side_matter_by_joined_names_and_inside_paragraphs():
    text = "<p>The article of this page, told in full.</p>"
    for side in ("<ol class=commentlist><li>first!</ol>", "<div id=google_ads_frame>Buy now</div>", "<div id=cookiebar>We use</div>",
                 "<p style='display: none'>secret</p>"):
        assert main_text(f"<div>{text}</div>{side}") == "The article of this page, told in full.", side
    line = "<p>One <span class=ad>Buy <span>now</span></span>line.</p><p>Two <b class=ad>unclosed<p>three"
    assert main_text(f"<div>{line}</div>") == "One line.\nTwo\nthree"
    deep = "<div>" * 150 + "text <nav>menu</nav><div class=ad>buy</div>more" + "</div>" * 150
    assert main_text(f"{deep}<p>after") == "text\nmore\nafter"


def test_title_before_the_article():
    text = "<p>The article.</p>"
    assert main_text(f"<body><h1>Title</h1><article>{text}</article>") == "Title\nThe article."
    assert main_text(f"<body><h1>Site</h1><article><h1>Own</h1>{text}</article>") == "Own\nThe article."


def test_time_grows_with_the_page():
    """Unclosed tags and thousands of alternating blocks; the square of their number would take minutes."""
    assert main_text("<p>text</p>" + "<a " * 100_000).startswith("text")
    page = "<div class=page>" + "<div class=a>x</div><section>y</section>" * 5000 + "</div>"
    outlines = [tree(list(slot_texts(parse(p), {}))) for p in (page, page.replace("</div></div>", "</div><ul></ul></div>"))]
    assert len(outlines[0]) < 50 and len(align(*outlines)) == len(outlines[0])
    assert len(main_text(page).split("\n")) == 10_000


def test_documents_without_any_language_stay(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert {r["doc_id"] for r in kept} == {1, 2, 6, 7, 8, 9, 10, 11, None} and {r["lang"] for r in kept} == {None}


def test_pipeline_keeps_one_of_each_copy(spark):
    packed = corpus_pipeline.run(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    ids = {r[0] for r in packed.select("doc_id").distinct().collect()}
    assert 100 < len(ids) < 200
