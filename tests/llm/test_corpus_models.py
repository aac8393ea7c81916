"""Language, toxicity and language-model scores, fingerprints, page texts and vector search."""

import hashlib
import math
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storeflow.llm import extraction, fingerprints, language, language_model, queries, search, toxicity


def test_parts_of_an_article_stay_whatever_their_topic():
    text = "A sentence of the article, long enough to count, with commas, and more of it. " * 3
    parts = ['<h2 id="search-algorithms">Search algorithms</h2>', '<h2 id="comments">On comments</h2>', '<section id="comments-on-the-law"><p>The law.</p></section>',
             '<h2 id="related-work">Related work</h2>', '<table class="hidden-gems"><tr><td>Gems</td></tr></table>']
    around = ['<div class="sidebar-left"><p>Side</p></div>', '<div id="comments"><p>First!</p></div>', '<div class="related-posts"><a href="/">More</a></div>',
              '<div class="ad-slot-3"><p>Buy</p></div>', '<p class="cookie-notice">Cookies</p>']
    page = f"<html><body><article><p>{text}</p>{''.join(parts)}{''.join(around)}<p>{text}</p></article></body></html>"
    found = extraction.main_text(page).split("\n")
    assert found == [text.strip(), "Search algorithms", "On comments", "The law.", "Related work", "Gems", text.strip()]


def test_languages_match_the_declared_ones(documents):
    docs = documents["sf0.01"]
    declared = {r.doc_id: r.lang for r in docs.collect()}
    found = language.identify(docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))).collect()
    undeclared = [r for r in found if r.doc_id % 2]
    assert len(found) == len(declared)
    assert sum(r.language == declared[r.doc_id] for r in undeclared) > 0.97 * len(undeclared)
    assert all(r.accepted for r in found)


def test_markup_address_and_host_decide_where_the_text_does_not(spark):
    rows = [("the house and the dog", "en-GB", "http://a.example.com/1")] * 20 + [("das haus und der hund", "DE", "https://www.b.example.de/2")] * 20
    rows += [("taxi", None, "https://www.b.example.de/3"), ("taxi", None, "http://a.example.com/4"), ("taxi", None, "http://new.de/"),
             ("taxi", "de", None), (None, None, "http://new.de/5"), ("das haus und der hund", "en", None)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id bigint, text string, markup string, url string")
    found = {r.id: r for r in language.identify(docs, "id", markup="markup", host=None, address="url").collect()}
    assert [found[i].language for i in range(40, 46)] == ["de", "en", "de", "de", "de", "de"]
    assert [found[i].accepted for i in range(40, 46)] == [True, True, True, True, False, True]


def test_rare_languages_are_found(spark):
    rows = [("the house and the dog", "en")] * 1500 + [("talo ja koira sekä kissa", "fi")] * 4 + [("talo ja kissa", None)]
    docs = spark.createDataFrame([(i, *r, None) for i, r in enumerate(rows)], "doc_id bigint, text string, lang string, source string")
    found = language.identify(docs).filter("doc_id >= 1499").orderBy("doc_id").collect()
    assert [(r.language, r.accepted) for r in found] == [("en", True)] + [("fi", True)] * 5


def test_languages_of_odd_rows(odd_rows, no_rows):
    found = language.identify(odd_rows).collect()
    assert len(found) == odd_rows.count()
    assert {r.doc_id for r in found if not r.accepted} == {2, 3, 4}
    assert language.identify(no_rows).count() == 0
    undeclared = language.identify(odd_rows.drop("lang"), markup=None).collect()
    assert {(r.language, r.accepted) for r in undeclared} == {(None, False)}


@pytest.fixture(scope="module")
def labels(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))


def test_toxicity_ranks_held_out_documents(spark, data_root, labels):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    found = queries.toxicity_scores(spark, os.path.join(data_root, "sf0.1")).join(labels, "doc_id").collect()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    held = [r for r in found if r.held_out]
    toxic, clean = ([r for r in held if r.toxic == t] for t in (1, 0))
    assert sum(r.predicted for r in toxic) > 0.85 * len(toxic)
    assert sum(r.predicted for r in clean) < 0.02 * len(clean)
    model = toxicity.train(docs, labels.filter(~queries.in_fold(4, 2)))
    worst = toxicity.offending_sentences(docs, model).groupBy("doc_id").count().collect()
    assert len({r.doc_id for r in worst} & {r.doc_id for r in toxic}) > 0.8 * len(toxic)


def test_offending_sentence_is_found(spark):
    clean = ["Ein guter Tag. Die Sonne scheint", "We walk home, and we sing!", "Nothing to see here. Move on", "Der Hund bellt"]
    insults = ["You grumbo", "That grumbo again", "Only a grumbo says so"]  # made up for the test
    texts = [f"{clean[i % 4]}. {insults[i // 3 % 3]}. {clean[(i + 1) % 4]}" if i % 3 == 0 else clean[i % 4] + ". " + clean[(i + 2) % 4] for i in range(60)]
    model = toxicity.fit(pa.array(texts), np.array([i % 3 == 0 for i in range(60)], float))
    docs = spark.createDataFrame([(1, "Move on. Such a grumbo! We sing."), (2, None), (3, "Move on.")], "doc_id bigint, text string")
    assert [(r.doc_id, r.sentence) for r in toxicity.offending_sentences(docs, model).collect()] == [(1, "Such a grumbo")]
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert scores[1] > 0.3 > scores[3] and scores[2] == 0


def test_toxicity_of_odd_rows(spark, odd_rows, no_rows):
    labels = spark.createDataFrame([(1, 1), (5, 0), (2, 0), (99, 1), (None, 1), (7, None)], "doc_id bigint, toxic int")
    model = toxicity.train(odd_rows, labels)
    assert toxicity.score(odd_rows, model).count() == odd_rows.count()
    assert toxicity.without_toxic(odd_rows, model, 1.1).columns == odd_rows.columns
    assert toxicity.score(no_rows, toxicity.train(no_rows, labels.limit(0))).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_text_probabilities(documents, name):
    rows = documents[name].collect()
    texts = [(r.doc_id, crc32(str(r.doc_id).encode()) % 5 == 1, [w.encode().lower() for w in re.findall(r"[^\x20\x09-\x0D]+", r.text or "")] + [None]) for r in rows]
    counts = Counter(t for _, held_out, tokens in texts if not held_out for t in tokens)
    total = sum(counts.values())
    expected = Counter((d, h, len(t), sum(counts[x] > 0 for x in t), total,
                        round(sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (len(counts) + 1))) for x in t), 3)) for d, h, t in texts)
    found = language_model.score(documents[name], queries.in_fold(5, 1)).collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in found) == expected
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)
    assert all(r.score < 0 for r in found)


def test_outcomes_of_the_language_model_add_up_to_one(spark):
    words = ["a", "b", "c", "d", "ab", "ba", "cd"]
    random = np.random.default_rng(5)
    docs = spark.createDataFrame([(i, " ".join(random.choice(words[:6], 8))) for i in range(40)], "doc_id bigint, text string")
    one_more = spark.createDataFrame([(1000 + i, f"a b {w}".strip()) for i, w in enumerate([*words, ""])], "doc_id bigint, text string")
    found = {r.doc_id: r.score for r in language_model.score(docs.union(one_more), F.col("doc_id") >= 1000).collect()}
    start = language_model.score(docs.union(spark.createDataFrame([(1000, "a b")], "doc_id bigint, text string")), F.col("doc_id") >= 1000)
    assert start.filter("doc_id = 1000").first().score == pytest.approx(found[1007], abs=1e-6)
    # P(a b w end) summed over w can't exceed P(a b).
    assert sum(10 ** found[1000 + i] for i in range(7)) < 1


def test_every_training_document_shapes_the_model(spark):
    random = np.random.default_rng(6)
    texts = [" ".join(random.choice(["ta", "ke", "mo", "li", "su", "ra"], 12)) for _ in range(300)]
    probe = (9999, "zin zan zin zan zin zan")

    def score(*planted):
        rows = [(i, t) for i, t in enumerate([*texts, *planted])] + [probe]
        docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
        return language_model.train(docs.filter("doc_id < 9999")), language_model.score(docs, F.col("doc_id") == 9999).filter("doc_id = 9999").first()

    (plain, without), (shaped, learned) = score("zan zin " * 40), score(*["zin zan " * 40] * 3)
    assert learned.score > without.score and not np.array_equal(plain.weights, shaped.weights)
    # One document more or less changes the weights, wherever it stands.
    for place in (0, 299):
        less = spark.createDataFrame([(i, t) for i, t in enumerate(texts) if i != place], "doc_id bigint, text string")
        assert not np.array_equal(language_model.train(less).weights, language_model.train(spark.createDataFrame(list(enumerate(texts)), less.schema)).weights)


def test_language_model_of_odd_rows(odd_rows, no_rows):
    assert language_model.score(odd_rows, F.col("doc_id") == 7).count() == odd_rows.count()
    untrained = language_model.score(odd_rows, F.lit(True)).collect()
    assert {(r.n_known, r.train_tokens) for r in untrained} == {(0, 0)}
    assert language_model.score(no_rows, F.lit(False)).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_fingerprints_of_edited_copies(documents, name):
    rows = sorted(documents[name].collect(), key=lambda r: (-r.doc_id, (r.text or "").encode()))
    expected = Counter()
    for r, after in zip(rows, rows[1:] + rows[:1]):
        text, half = r.text or "", len(r.text or "") // 2
        expected[r.doc_id, len(text), hashlib.sha256((text[:len(text) - half] + (after.text or "")[:half]).encode()).hexdigest()] += 1
    found = fingerprints.compare_with_next(documents[name]).collect()
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == expected
    by_text = {}
    texts = {r.doc_id: r.text for r in rows if sum(o.doc_id == r.doc_id for o in rows) == 1}
    assert all(by_text.setdefault(texts[r.doc_id] or "", r.fingerprint) == r.fingerprint for r in found if r.doc_id in texts)
    long = [r for r in found if r.n_chars > 300]
    assert sum(r.near_edited > r.near_next for r in long) > 0.97 * len(long)


def test_fingerprints_of_odd_rows(odd_rows, no_rows):
    assert fingerprints.compare_with_next(odd_rows).count() == odd_rows.count()
    alone = fingerprints.compare_with_next(odd_rows.filter("doc_id = 7")).first()
    assert alone.near_next == 1.0
    assert fingerprints.compare_with_next(odd_rows).inputFiles()  # kept compressed
    assert fingerprints.compare_with_next(no_rows).count() == 0


def test_copies_with_a_changed_word_are_found(spark, documents):
    random = np.random.default_rng(4)
    texts = sorted({r.text for r in documents["sf0.01"].collect() if r.text and len(r.text.split()) >= 50})
    rows = [(i, fingerprints.fingerprint(t).tobytes()) for i, t in enumerate(texts)]
    alone = {r.doc_id for r in fingerprints.with_near_copies(spark.createDataFrame(rows, "doc_id bigint, fingerprint binary")).collect() if not r.near_copy}
    for i in sorted(alone):
        words = texts[i].split(" ")
        words[random.integers(len(words))] = "otherwise"
        rows.append((1_000_000 + i, fingerprints.fingerprint(" ".join(words)).tobytes()))
    prints = spark.createDataFrame(rows, "doc_id bigint, fingerprint binary").cache()
    found = {r.doc_id for r in fingerprints.with_near_copies(prints).collect() if r.near_copy}
    assert len(found & alone) > 0.9 * len(alone) > 100
    # No link between texts that aren't alike.
    bits = {i: np.frombuffer(value, "<u8") for i, value in rows}
    links = fingerprints.near_fingerprints(prints.withColumnRenamed("doc_id", "id")).collect()
    assert links and min(fingerprints.likeness(bits[r.a], bits[r.b]) for r in links) > 0.8


def test_near_fingerprints_are_found(spark):
    random = np.random.default_rng(2)
    values = random.integers(0, 256, (60, 32), dtype=np.uint8)
    for i in range(30):
        values[30 + i] = values[i]
        for bit in random.choice(64, i % 12, replace=False):
            values[30 + i, bit // 8] ^= 1 << bit % 8
    rows = spark.createDataFrame([(i, v.tobytes()) for i, v in enumerate(values)], "id bigint, fingerprint binary")
    found = {(r.a, r.b) for r in fingerprints.near_fingerprints(rows).collect()}
    assert found == {(i, 30 + i) for i in range(30) if i % 12 <= 5}
    again = rows.withColumnRenamed("id", "doc_id").union(rows.filter("id = 8"))
    copies = {r.doc_id for r in fingerprints.with_near_copies(again).collect() if r.near_copy}
    assert copies == {8, *(i for pair in found for i in pair)}


PAGE = """<!DOCTYPE html><html lang=en><head><title>Not this</title><style>p{{}}</style></head><body class="has-sidebar">
<header><p>Site name, slogan, and more</p></header><nav><ul><li><a href="/a">Menu</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, many, many cookies, all of them tasty.</p></div>
<div id=content>{}</div>
<div class="comments"><p>First! I liked this, really, a lot, more than others did, by far.</p></div>
<footer>&copy; 2026</footer><script>var t="<p>no</p>";</script></body></html>"""


@pytest.mark.parametrize("article, expected", [
    ("<article><h1>Title &amp; all</h1><p>One,\n two&nbsp;three.<p>Four <b>five</b><br>six.</article>", "Title & all\nOne, two three.\nFour five six."),
    ("<h1>Head</h1><div class=ad>Buy!</div><p>A first paragraph, with a comma.</p><form><input><p>Sign up</p></form><ul><li>x<li>y</ul>",
     "Head\nA first paragraph, with a comma.\nx\ny"),
    ("<article><section><p>Part one, long enough to count.</p></section><section><p>Part two, also long enough.</p></section></article>",
     "Part one, long enough to count.\nPart two, also long enough."),
    ("<article><p>Cut off in the mid", "Cut off in the mid"),
    ("<article><p>1 &lt; 2 <!-- no --> &#233;&eacute;</p></article>", "1 < 2 éé"),
])
def test_main_text(article, expected):
    page = PAGE.format(article) if not article.endswith("mid") else PAGE.format("|").split("|")[0] + article
    assert extraction.main_text(page) == expected


@pytest.mark.parametrize("page, expected", [
    ('<div class="layout has-sidebar"><div class="search header"><article><p>The text.</p></article></div><div class=sidebar><p>Aside</p></div></div>', "The text."),
    ('<div class="no-sidebar"><p>The text, all of it.</p></div>', "The text, all of it."),
    ('<div class="banner page"><div><p>The text, all of it.</p></div><div class=ad>Buy!</div></div><div class=share>Share</div>', "The text, all of it."),
    ('<div><p>The text.</p></div><div class=comments><article><p>A much longer remark than the text, by far.</p></article></div>', "The text."),
    ('<div class=sidebar><article><p>Teaser</p></article></div><article><p>The text, longer.</p></article>', "The text, longer."),
])
def test_layout_classes_around_the_article(page, expected):
    assert extraction.main_text(page) == expected


LONG = "<p>A long paragraph, with commas, that goes on.</p>" * 20


@pytest.mark.parametrize("page", [
    "<article><h1>Head</h1><section>{}</section><section><p>Short one.</p><p>Short two.</p></section></article>",
    "<div><h1>Head</h1><div><div>{}</div><ul><li>Short one.</li><li>Short two.</li></ul></div><ul><li><a href=/x>Link</a></ul></div>",
    "<h1>Head</h1><div>{}</div><table><tr><td>Short one.<td>Short two.</table><div>(c) 2026</div>",
    "<main><h1>Head</h1><div>{}</div><blockquote>Short one.</blockquote>Short two.</main>",
])
def test_short_parts_of_an_article_stay(page):
    lines = extraction.main_text(page.format(LONG)).split("\n")
    assert len(lines) == 23 and [lines[0], *lines[-2:]] == ["Head", "Short one.", "Short two."]


def test_pages_of_the_tables(spark, data_root):
    for name in ("sf0.01", "odd"):
        pages = {r.page_id: r for r in spark.read.parquet(os.path.join(data_root, name, "pages.parquet")).collect()}
        for r in queries.page_texts(spark, os.path.join(data_root, name)).collect():
            assert r.n_chars == len(r.text)
            page = pages[r.page_id].html or ""
            article = re.search("<article>(.*?)(</article>|$)", page, re.S)
            plain = " ".join(extraction.html.unescape(re.sub("<[^>]*>", " ", article[1])).split()) if article else ""
            assert r.text.split() == plain.split()
    assert [extraction.main_text(p) for p in (None, "", "<!--", "<p>", "<nav>only a menu</nav>")] == ["", "", "", "", ""]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_search_finds_the_highest_products(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()}
    valid = {i: np.floor(64 * np.array(v, float)) for i, v in rows.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    ids = np.array(sorted(valid))
    expected = set()
    for q in ids[ids % 20 == 0]:
        others = [i for i in ids.tolist() if i != q and len(valid[i]) == len(valid[q])]
        best = sorted((-int(valid[i] @ valid[q]), i) for i in others)[:20]
        expected |= {(int(q), n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, folder).collect()} == expected


def test_search_of_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 3)
    monkeypatch.setattr(search, "QUERIES", 1)
    rows = [(0, [1, 0]), (1, [1, 0]), (2, [1, 0]), (3, [-5, 1]), (4, None), (5, [None, 1]), (6, [1]), (7, []), (None, [1, 1]), (20, [3, 4]), (20, [3, 4])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    found = {tuple(r) for r in search.top_products(vectors, F.col("vec_id") % 20 == 0, 3).collect()}
    assert found == {(0, 1, 20, 3), (0, 2, 1, 1), (0, 3, 2, 1), (20, 1, 0, 3), (20, 2, 1, 3), (20, 3, 2, 3)}
    assert search.top_products(vectors.limit(0), F.lit(True)).count() == 0
