"""Sharding, quality rules, language identification and page texts."""

from __future__ import annotations

import json
import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm.language_id import fit_language_model, identify_language, is_held_out
from tillroll.llm.pages import align, blocks, expression, extract_main_text, stream
from tillroll.llm.quality import jensen_shannon, judge_quality
from tillroll.llm.sharding import shard_documents


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(1)
    texts = [None, None, "", *(f"text {i}" for i in range(900)), *["hot"] * 400]
    texts += [f"copy {i}" for i in range(60) for _ in range(rng.randint(2, 6))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = shard_documents(docs, shards=8, rounds=6).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
    homes = {}
    for r in rows:
        homes.setdefault(texts[r.doc_id], set()).add(r.shard)
    copied = [len(homes[f"copy {i}"]) for i in range(60)]
    assert sum(n == 1 for n in copied) >= 40  # random shards would keep about ten together


def test_large_groups_end_in_few_shards(spark):
    copies = {"a": 2500, "b": 800, "c": 500, "d": 300, "e": 120}
    texts = [t for t, n in copies.items() for _ in range(n)] + [f"text {i}" for i in range(3780)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shard_documents(docs, shards=8).collect()
    assert set(Counter(r.shard for r in rows).values()) == {1000}
    homes = {t: len({r.shard for r in rows if texts[r.doc_id] == t}) for t in copies}
    assert homes["a"] <= 4 and all(homes[t] == 1 for t in "bcde")


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "a"), (1, "a"), (None, "b")]])
def test_few_rows_are_sharded(spark, rows):
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=5).collect()
    assert len(got) == len(rows) and all(n == 1 for n in Counter(r.shard for r in got).values())


def base_counts(text):
    text = text or ""
    blank = " \t\n\x0b\f\r"
    words = [w for w in "".join(" " if c in blank else c for c in text).split(" ") if w]
    lines = [x for x in text.split("\n") if x.strip(blank)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(4)
    common = "the of and to in is that for it as was with be by on are".split()

    def prose(n):
        return " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("aeinorstl", k=6)) for _ in range(n))
    texts = [None, "", " \n\x0b", "a\xa0b c", "x\nx\n x\n\ny", *(prose(rng.randint(1, 200)) for _ in range(40))]
    noise = ["%%$$ ".join(prose(90).split()) for _ in range(3)]  # made-up junk
    twice = prose(60)
    noise += ["%%$$ ".join(prose(n).split()) for n in (25, 50, 79)]
    texts += noise + [f"{twice}\n{twice}", " ".join(["word"] * 30), " ".join(rng.choices("ab", k=300))]
    docs = spark.createDataFrame([(i, t, "en" if i % 3 else None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for r in judge_quality(docs).collect():
        want = base_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        if 5 <= r.doc_id < 45 and not 80 <= want[0] < 110:
            assert r.kept == (not r.base_failed)
        elif texts[r.doc_id] in noise:
            assert not r.base_failed and not r.kept
    assert judge_quality(docs.limit(0)).count() == 0


def natural_texts(rows, min_words=80, per_language=20):
    """Verdicts on (text, lang) rows in plain Python, base rules left out."""
    classes = [str.isupper, str.isdigit, lambda c: c.isascii() and not c.isalnum() and c > " ", lambda c: "\x80" <= c <= "\u024f", lambda c: c > "\u024f"]
    split = [(text.split(), text, lang) for text, lang in rows]
    held = {}
    for words, _, lang in split:
        if lang:
            held.setdefault(lang, Counter()).update(set(words))
    bins = sorted({w for c in held.values() for w, _ in sorted(c.items(), key=lambda x: (-x[1], x[0]))[:per_language]})

    def counts(words, text):
        letters = [sum(c.isascii() and is_one(c) if i < 3 else is_one(c) for c in text) for i, is_one in enumerate(classes)]
        letters.append(sum(c.isspace() for c in text))
        known = Counter(words)
        common = [known[w] for w in bins]
        return [letters + [len(text) - sum(letters)], common + [len(words) - sum(common)]]

    def shares(values):
        return [v / max(1, sum(values)) for v in values]

    def distance(p, q):
        return math.sqrt(max(0, sum(a * math.log2(2 * a / (a + b)) / 2 for x, y in ((p, q), (q, p)) for a, b in zip(x, y) if a)))
    references = []
    for lang in held:
        long = [counts(words, text) for words, text, x in split if x == lang and len(words) >= min_words]
        if long:
            references.append([shares([sum(v) for v in zip(*(c[i] for c in long))]) for i in (0, 1)])
    found = []
    for words, text, _ in split:
        near = [min(distance(shares(c), r[i]) for r in references) for i, c in enumerate(counts(words, text))]
        found.append((near, near[0] <= 0.24 and (len(words) < min_words or near[1] <= 0.318)))
    return found


def test_quality_references_come_from_the_labelled_texts(spark):
    rng = random.Random(8)
    # Two made-up languages with frequent words of their own, and junk labelled as one of them.
    frequent = {"qa": ["zo", "ki", "ŧa", "Um", "ne"], "qb": ["ло", "ми", "ра", "то"]}
    letters = {"qa": "aeioklmn", "qb": "абвгдеик"}

    def prose(lang, n):
        return " ".join(rng.choice(frequent[lang]) if rng.random() < 0.5 else "".join(rng.choices(letters[lang], k=7)) for _ in range(n))
    rows = [(prose(lang, rng.choice([30, 90, 200, 300])), lang if rng.random() < 0.8 else None) for lang in frequent for _ in range(40)]
    rows += [(" ".join("".join(rng.choices("0123456789#%", k=6)) for _ in range(n)), "qa") for n in (40, 120)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    for i, (near, natural) in enumerate(natural_texts(rows)):
        assert (got[i].character_distance, got[i].common_distance) == pytest.approx(tuple(near), abs=1e-6)
        assert got[i].kept == natural == (i < 80)
    # A language with too few labelled texts for a reference of its own is not held against others.
    rare = docs.withColumn("lang", F.when(F.col("doc_id") == 81, "qc").otherwise(F.col("lang")))
    assert {r.doc_id for r in judge_quality(rare, min_share=0.05).where("not kept").collect()} == {80}


def test_jensen_shannon_distance(spark):
    p, q = [0.5, 0.5, 0.0], [0.1, 0.0, 0.9]
    mean = [(a + b) / 2 for a, b in zip(p, q)]
    want = math.sqrt(sum(a * math.log2(a / m) / 2 for x in (p, q) for a, m in zip(x, mean) if a))
    got = spark.range(1).select(jensen_shannon(F.array(*map(F.lit, p)), q)).first()[0]
    assert got == pytest.approx(want)


def test_language_of_unseen_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = fit_language_model(docs.where(~is_held_out()), docs_per_language=60)
    assert (model.weights == 0).mean() > 0.3
    rows = identify_language(docs.where(is_held_out()), model).collect()
    assert sum(r.lang == r.language.lang for r in rows) >= 0.97 * len(rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "é"), (4, "é"), (None, "the of and " * 90000)],
                                "doc_id long, text string")
    got = {r.doc_id: r.language for r in identify_language(odd, model).collect()}
    assert [got[i].lang for i in (1, 2, 3)] == ["und"] * 3 and got[4].lang in model.languages
    assert got[None].lang == "en" and all(0 <= x.score <= 1 for x in got.values())


def test_no_labelled_text(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "text", None)], "doc_id long, text string, lang string")
    rows = identify_language(docs, fit_language_model(docs)).collect()
    assert {r.language.lang for r in rows} == {"und"}


# Made-up pages of one template.
PAGE = """<!DOCTYPE html><html><head><title>{0}</title><script>var a = "<p>no</p>";</script></head><body>
<NAV><ul><li><a href='/a'>Home</a></li><li>News</li></ul></NAV><div class="ad box">Buy</div>{1}
<footer>&copy; us</footer></body></html>"""


def test_main_text_of_pages(spark):
    article = "<article><h1>A &amp; B</h1><p>One <b>two</b>\n  three<br>four<p>Five<ul><li>six</li></ul>{0}</article>"
    pages = [
        PAGE.format("t", article.format("")),
        PAGE.format("t", article.format("<section id=comments><p>first!</p></section><form>mail</form>")),
        PAGE.format("t", "<div><p>No article &lt;here&gt;</p></div>"), None, "", "just text", "<p>cut of<"]
    rows = [(i, "http://Site.example/x", p, "c") for i, p in enumerate(pages)]
    rows += [(7, None, pages[0], "c"), (7, None, pages[0], "c")]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = extract_main_text(docs).collect()
    whole = "A & B\n\nOne two three four\n\nFive\n\nsix"
    assert len(got) == len(rows) and {r.host for r in got} == {"c"}
    assert {r.page_id: r.main_text.text for r in got} == {
        0: whole, 1: whole, 2: "No article <here>", 3: "", 4: "", 5: "just text", 6: "cut of<", 7: whole}


def test_text_that_a_host_repeats_is_template(spark):
    def page(i, inner="", outer=""):  # made-up pages
        return (f"<body><div class=x1><p>Join our club today</p><ul><li>Top</li><li>New</li></ul></div>{outer}"
                f"<h1>Title {i}</h1><p>Text {i}</p>{inner}<p>Tell your friends about this page</p></body>")
    rows = [(i, "http://a.example/", page(i, "<table><tr><td>cell</table>" if i % 3 else "")) for i in range(9)]
    rows += [(9, "http://a.example/", "<body><p>Other</p></body>"), (10, "http://one.example/", page(10))]
    rows += [(i, "http://copies.example/", page(0)) for i in (11, 12, 13)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    got = {r.page_id: r.main_text.text.split("\n\n") for r in extract_main_text(docs).collect()}
    # Every page with a table has the same cell, and they are more than half.
    assert [got[i] for i in range(9)] == [[f"Title {i}", f"Text {i}"] for i in range(9)] and got[9] == ["Other"]
    for i, n in {10: 10, 11: 0, 12: 0, 13: 0}.items():  # nothing to compare with
        assert got[i] == ["Join our club today", "Top", "New", f"Title {n}", f"Text {n}", "Tell your friends about this page"]


def test_articles_keep_what_their_host_repeats(spark):
    # Made-up recipes: the subheadings and the last line are the same on every page.
    inner = "<h1>Dish {0}</h1><h2>Ingredients</h2><p>Take {0}.</p><h2>Method</h2><p>Cook {0}.</p><p>Serves four.</p>"
    rows = [(i, "http://food.example/", f"<body><div>Top</div><article>{inner.format(i)}</article></body>") for i in range(6)]
    rows += [(i, "http://two.example/", f"<main><p>{i}</p><p>By the editors.</p></main>") for i in (6, 7)]
    rows += [(i, "http://plain.example/", f"<body><div>We use biscuits</div>{inner.format(i)}</body>") for i in range(8, 13)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r.page_id: r.main_text.text.split("\n\n") for r in extract_main_text(docs).collect()}
    for i in range(6):
        assert got[i] == [f"Dish {i}", "Ingredients", f"Take {i}.", "Method", f"Cook {i}.", "Serves four."]
    assert got[6] == ["6", "By the editors."]
    for i in range(8, 13):  # without an article, only headings of what stays are told from the template
        assert got[i] == [f"Dish {i}", "Ingredients", f"Take {i}.", "Method", f"Cook {i}."]


@pytest.mark.parametrize("n", [20, 1500])
def test_notices_are_found_among_any_number_of_texts(spark, n):
    pages = ["".join(f"<p>{i} {k}</p>" for k in range(n)) for i in range(10)]  # made-up pages, six with a notice
    docs = spark.createDataFrame([(i, "http://a.example/", "<p>Sale ends soon</p>" * (i < 6) + page) for i, page in enumerate(pages)],
                                 "page_id long, url string, html string").repartition(3)
    for r in extract_main_text(docs).collect():
        assert r.main_text.text == "\n\n".join(f"{r.page_id} {k}" for k in range(n))


def test_main_text_of_deeply_nested_pages(spark):
    deep = "<div>" * 200 + "deep{0}" + "</div>" * 200
    pages = [  # made-up pages with more levels than paths name
        f"<body><div><article><p>one</p>{deep.format('')}<p>two</p></article></div><p>out</p></body>",
        f"<body><article>{deep.format('<nav>menu</nav><div class=ad><p>buy</p></div> end')}</article></body>",
        f"<body><p>out</p>{deep.format('<article><p>in</p></article>')}</body>"]
    docs = spark.createDataFrame([(i, f"http://{i}.example/", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: r.main_text.text for r in extract_main_text(docs).collect()} == {
        0: "one\n\ndeep\n\ntwo", 1: "deep\n\nend", 2: "in"}


def test_alignment_makes_optional_and_repeated_groups():
    a, b = (stream(blocks(f"<main><h1>x</h1>{rest}</main>")) for rest in ("<ul><li>1</li><li>2</li></ul>", "<table><tr><td>1</table>"))
    both = align(a, b)
    assert expression(both) == ("<main><h1>#</h1>(<ul><li>(#)+</li></ul>)?(<table><tr><td>#</td></tr></table>)?</main>")
    assert align(both, a) == both and json.loads(json.dumps(both)) == both
