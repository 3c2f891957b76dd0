import hashlib
import random

from corpus import SCHEMA, documents, say
from pyspark.sql import functions as F

from dailywx.llm import jobs, quality
from dailywx.llm.contamination import clean_documents, find_passages, words_of
from dailywx.llm.licenses import NOTICES, NoticeAutomaton, scan_licenses
from dailywx.llm.page_text import PageModel, extract_text
from dailywx.llm.quality import judge
from dailywx.llm.shard_table import fill_table, place
from dailywx.llm.url_filter import judge_urls, train


def test_passages_match_looking_everywhere(spark):
    made = random.Random(3)
    items = [("1", say(made, 30)), ("2", "Only Four words here"), ("3", None), ("4", "...")]
    parts = items[0][1].split()
    rows = documents() + [
        (500, f"{say(made, 50)} {' '.join(parts[3:25]).upper()}, {say(made, 9)} only four, WORDS here", "en", "x"),
        (501, " ".join(parts[:12]), "en", "x"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    strings = {}
    for item, text in items:
        words = words_of((text or "").encode())
        for i in range(max(1, len(words) - 12) if words else 0):
            strings.setdefault(tuple(words[i:i + 13]), set()).add(item)
    found = [r for size in (1 << 20, 40) for r in find_passages(docs, benchmark, F.struct("doc_id", "text"), block_bytes=size).collect()]
    assert len(found) == 2 * len(rows)
    for r in found:
        words, hit, ids = words_of((r.row.text or "").encode()), set(), set()
        for string, own in strings.items():
            for i in range(len(words) - len(string) + 1):
                if tuple(words[i:i + len(string)]) == string:
                    hit |= set(range(i, i + len(string)))
                    ids |= own
        assert (r.n_words, {i for s in r.spans for i in range(s.start, s.stop)}, set(r["items"])) == (len(words), hit, ids)
    assert {r.doc_id for r in docs.select("doc_id").subtract(clean_documents(docs, benchmark).select("doc_id")).collect()} == {500}


def test_quality_on_held_out_text(spark):
    made = random.Random(4)
    good = [(i, ". ".join(say(made, 9).capitalize() for _ in range(6)), "en", "x") for i in range(120)]
    bad = [(1000 + i, " ".join(w + made.choice(["$$$", "***", "###"]) for w in say(made, 40).split()), "en", "x") for i in range(20)]
    bad += [(1100 + i, " ".join(w for w in say(made, 6).split() for _ in range(15)), None, "x") for i in range(20)]
    docs = spark.createDataFrame(good + bad + [(2000, None, None, None), (2001, "", "fr", "x")], SCHEMA)
    trusted = spark.range(60).withColumnRenamed("id", "doc_id")
    accepted = {r.row.doc_id for r in judge(docs, trusted).where("accepted").collect()}
    assert len([i for i in range(60, 120) if i in accepted]) >= 58
    assert not [i for i in accepted if 1000 <= i < 2000] and {2000, 2001} <= accepted


def test_quality_knows_words_and_their_order(spark):
    made = random.Random(6)
    words = "morning evening walking singing building painting reading cooking fishing planting 1984ing сидing".split()
    good = [(i, " ".join(words * 5), "en", "x") for i in range(60)]
    mixed = made.sample(words, len(words)) * 5  # the letters before each word's first are as before
    other = " ".join(words * 5).replace("1984", "2075").replace("сид", "СИД")
    docs = spark.createDataFrame(good + [(100, good[0][1], "en", "x"), (101, " ".join(mixed), "en", "x"), (102, other, "en", "x")], SCHEMA)
    found = {r.row.doc_id: r.surprise for r in judge(docs, spark.range(60).withColumnRenamed("id", "doc_id")).collect()}
    assert len(found) == 63 and 1.1 * found[100] < min(found[101], found[102]), found


def test_many_trusted_ids_give_the_same_result(spark, monkeypatch):
    made = random.Random(7)
    docs = spark.createDataFrame([(i, say(made, 30), "en", "x") for i in range(80)], SCHEMA)
    trusted = spark.range(0, 80, 2).withColumnRenamed("id", "doc_id")
    scores = lambda: {r.row.doc_id: (round(r.surprise, 2), r.accepted) for r in judge(docs, trusted).collect()}
    few = scores()
    monkeypatch.setattr(quality, "BROADCAST_IDS", 0)
    monkeypatch.setattr(quality, "HELD_KEYS", 50)
    assert scores() == few and len(few) == 80


def test_licence_phrases_and_notices(spark):
    rows = [
        (1, "Code. Released under the MIT\nLicense, and the mit license.", "en", "x"), (2, "Licensed under CC BY-NC 4.0.", "en", "x"),
        (3, "commit license", "en", "x"), (4, None, None, None),
    ]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 4, 8, "mit")
    assert (found[2].base_labels, found[2].labels, found[2].first_word) == ("", "cc-by-nc", None)
    assert found[3].labels == found[4].labels == "" and found[4].n_words == 0
    twice = spark.createDataFrame([rows[1], rows[1]], "doc_id int, text string, lang string, labels string")
    assert [r.labels for r in scan_licenses(twice).collect()] == ["cc-by-nc"] * 2 and scan_licenses(twice.limit(0)).count() == 0


def test_every_place_of_a_licence_paragraph_is_found():
    made, automaton = random.Random(8), NoticeAutomaton(NOTICES)
    paragraphs = [(label, words_of(p.encode())) for label, text in NOTICES.items() for p in text.split("\n\n")]
    for _ in range(20):
        words, planted = words_of(say(made, 30).encode()), []
        for label, paragraph in made.sample(paragraphs, 4):
            planted.append((label, 1.0, len(words), len(words) + len(paragraph)))
            words += paragraph + words_of(say(made, 12).encode())
        found = automaton.covered(words, 3, 5, 0.7)
        assert set(planted) <= set(found)
        inside = [i for _, _, a, b in planted for i in range(a, b)]
        assert all(a in inside and b - 1 in inside for _, _, a, b in found)  # others are like paragraphs of other licences
    label, paragraph = next(x for x in paragraphs if x[0] == "isc")
    assert automaton.covered(paragraph[:10] + [b"new"] * 3 + paragraph[11:], 3, 5, 0.9)[0][0] == "isc"
    assert not automaton.covered(paragraph[:10] + [b"new"] * 6 + paragraph[10:], 3, 5, 0.9)
    many = automaton.covered((paragraph + [b"x"] * 9) * 20_000, 3, 5, 0.9)  # 4 MB of notices, in linear time
    assert [x[2] for x in many if x[0] == "isc"] == [i * (len(paragraph) + 9) for i in range(20_000)]


def test_urls_by_rule_then_by_characters(spark):
    # Made-up URLs.
    labelled = spark.createDataFrame(
        [(f"http://casino{i}.example.com/win", 1) for i in range(20)] + [(f"http://garden{i}.example.com/notes", 0) for i in range(20)],
        "url string, label int",
    )
    urls = [
        "http://a.NET/x?y", "https://m.example.net/en/1", "http://example.com/de/", "http://b.org/fr/#t", "http://a.net", None, "x",
        "http://casino99.example.com/win", "http://garden99.example.com/notes", "http://notexample.com/de/",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = [tuple(r)[1:5] for r in judge_urls(pages, train(labelled)).orderBy("page_id").collect()]
    assert found[:4] == [
        ("a.net", "/x", "net/", "block"), ("m.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.com", "/de/", "example.com/de/", "block"), ("b.org", "/fr/", "org/fr/", "allow"),
    ]
    assert [x[:3] for x in found[4:7]] == [("a.net", "", None), ("", "", None), ("", "", None)]
    assert [x[3] for x in found[7:9]] == ["block", "allow"] and found[9][2] is None


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = fill_table(names, 10_007), fill_table(names[:-1], 10_007)
    assert max(map(before.count, names)) - min(map(before.count, names)) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != "s9") < 0.2 * len(before)
    rows = spark.createDataFrame([(None, "a", "b"), (1, "a", "b"), (1, "a", "b")], "doc_id bigint, shard string, slot string")
    placed = place(rows, F.col("doc_id"), names).collect()
    assert len(placed) == 3 and {r.shard for r in placed} <= set(names) and placed[0].slot == "b"


def test_main_text_of_pages(spark):
    made = random.Random(5)
    labelled = []
    for _ in range(60):  # made-up pages
        blocks = [say(made, made.choice([2, 30])) for _ in range(5)]
        around = f"<nav><ul><li><a href=x>{say(made, 2)}</a></li></ul></nav><div class=ad>{say(made, 9)}</div>"
        labelled.append((f"<body>{around}<article>{''.join(f'<p>{b}</p>' for b in blocks)}</article><footer>{say(made, 5)}</footer>", "\n".join(blocks)))
    model = PageModel(labelled[:40])
    assert [model.text(page).split("\n\n") for page, _ in labelled[40:]] == [text.split("\n") for _, text in labelled[40:]]
    for broken in ("<a " * 300_000, "<!x" * 300_000, "<p title='x" * 90_001, "<div>" * 30_000 + "</p>" * 30_000):  # in linear time
        assert model.text(f"<article><p>{labelled[0][1]}</p></article>{broken}") is not None
    page = "<nav><a>Home</a></nav><article><h1>A &amp;\n B</h1><script>'</p>'</script><p><b>one<br><p>two <i>th</i>ree</article><footer>(c)"
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "< <p")], "page_id int, url string, html string")
    found = {r.page_id: r for r in extract_text(pages, spark.createDataFrame(labelled, "html string, text string")).collect()}
    assert (found[1].text, found[1].n_chars, found[2].text) == ("A & B\n\none\n\ntwo three", 21, "")


def test_the_jobs_over_pages_learn_from_the_examples(spark, tmp_path):
    rows = [(1, "http://x.example.net/en/a", "<body><article>Short text.</article></body>"), (2, "https://casino-poker.example.com/", None),
            (2, None, ""), (3, "http://garden.example.org/notes", "<main><p>One.</p><p>Two.</p></main><footer>(c) us</footer>")]
    spark.createDataFrame(rows, "page_id int, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    texts = jobs.texts_of_pages(spark, str(tmp_path)).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in texts) == [(1, "Short text.", 11), (2, "", 0), (2, "", 0), (3, "One.\n\nTwo.", 10)]
    judged = {(r.page_id, r.host): (r.rule, r.verdict) for r in jobs.judged_pages(spark, str(tmp_path)).collect()}
    assert judged[1, "x.example.net"] == ("example.net/en/", "allow") and judged[2, "casino-poker.example.com"] == (None, "block")
    assert judged[3, "garden.example.org"] == (None, "allow") and len(judged) == 4
    spark.createDataFrame([], "page_id int, url string, html string").write.parquet(f"{tmp_path}/none/pages.parquet")
    assert jobs.texts_of_pages(spark, f"{tmp_path}/none").count() == jobs.judged_pages(spark, f"{tmp_path}/none").count() == 0


def test_the_contamination_job(spark, tmp_path):
    made = random.Random(11)
    passage = say(made, 14)
    rows = [(1, f"{say(made, 300)} {passage}"), (2, f"{say(made, 100)} {passage.upper()} {say(made, 20)}"), (2, None), (3, "")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    items = [("b", passage), ("a", f"{passage} more"), ("c", None), (None, passage)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    both, none = (hashlib.sha256(x).hexdigest() for x in (b"a,b", b""))
    found = sorted(map(tuple, jobs.contaminated_documents(spark, str(tmp_path)).collect()))
    assert found == [(1, 314, 14, 2, both, False), (2, 0, 0, 0, none, False), (2, 134, 14, 2, both, True), (3, 0, 0, 0, none, False)]
    docs, benchmark = (spark.read.parquet(f"{tmp_path}/{t}.parquet") for t in ("documents", "benchmark"))
    assert clean_documents(docs, benchmark.limit(0)).count() == 4 and clean_documents(docs.limit(0), benchmark).count() == 0
