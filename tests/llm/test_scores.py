"""Language, toxicity, personal data and url verdicts on small made-up rows."""

import random
import re
import time

from tickerlake.llm import language_id, pii, queries, toxicity, url_filters


def test_languages_are_told_apart_on_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    judged = queries.document_languages(spark, sf01).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.97 * len(judged) > 0


def test_texts_without_letters_have_no_language(spark):
    model = language_id.train(spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("x", None)], "text string, lang string"), queries.tokenizer_file(queries.PIECES))
    docs = spark.createDataFrame([(None, 1.0), ("", 1.0), ("12 !", 1.0), ("the dog", 1.0), ("und die", 1.0), ("ab" * 9000, 1.0)], "text string, score double")
    rows = language_id.identify(docs, model).collect()
    assert [r.lang_pred for r in rows][:5] == ["und", "und", "und", "en", "de"] and all(0 <= r.score <= 1 for r in rows)
    untrained = language_id.train(docs.limit(0).withColumnRenamed("score", "lang"), queries.tokenizer_file(queries.PIECES))
    assert {r.lang_pred for r in language_id.identify(docs, untrained).collect()} == {"und"}


def test_toxic_texts_are_found_though_misspelled(spark):
    # made-up insults stand for a real lexicon
    r = random.Random(2)
    plain = lambda n: " ".join("".join(r.choice("aeinorst") for _ in range(4)) for _ in range(n))
    rows = [(f"{plain(20)} {r.choice(['grumblehead', 'fuzzbrain'])} {plain(5)}", 1) for _ in range(60)] + [(plain(25), 0) for _ in range(200)] + [(None, 1), ("x", None)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    docs = spark.createDataFrame([("you grumblehead",), ("you grumblehaed grumblhead fuzbrain",), (plain(30),), ("",), (None,)], "text string")
    scores = [r.score for r in toxicity.score_toxicity(docs, model).collect()]
    assert scores[0] > 0.5 and scores[1] > 0.5 and max(scores[2:]) < 0.5


def test_trie_finds_terms_within_one_edit():
    terms = {"stupid": 1.0, "moron": 2.0, "clown": 3.0, "bad": 1.0}
    trie, r = toxicity.Trie(terms), random.Random(1)

    def edits(w):
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        return {a + b[1:] for a, b in cuts} | {a + c + b for a, b in cuts for c in "abcdn"} | {a + c + b[1:] for a, b in cuts for c in "abcdn"}

    for term in terms:
        for word in edits(term):
            hit = trie.nearest(word)
            assert (hit is not None) == (word in terms or len(word) >= toxicity.FUZZY and any(len(t) >= toxicity.FUZZY and word in edits(t) for t in terms)), word


def test_pattern_spans_equal_the_plain_patterns():
    def plain(t):
        found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
        found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t) if all(int(p) <= 255 for p in m.group().split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", t):
            d = re.sub("[^0-9]", "", m.group())
            if 13 <= len(d) <= 19 and sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0:
                found.append(("card", *m.span()))
        return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", t) if 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15]

    r = random.Random(2)  # made-up addresses and numbers
    parts = ["1", "22", "255", "256", ".", "+", "+1", " ", "-", "(", ")", "@", "a", "b.c", "_", "4111111111111111", "\n", "é", "٣"]
    for _ in range(5000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 40)))
        assert pii.pattern_spans(text) == plain(text)


def test_field_adds_spans_beside_the_patterns(spark):
    # all made up for this test
    texts = ["call (988) 555-2485 now", "x password=3da3a2ce706927ddf6 y", "mail a.b@c.example.com", "Version 2.0. of 2019, 45 men", None, ""]
    rows = pii.find_personal_data(spark.createDataFrame([(t, 1) for t in texts], "text string, spans int")).collect()
    assert [[(s.kind, s.pattern) for s in r.spans] for r in rows] == [[("phone", False)], [("secret", False)], [("email", True)], [], [], []]


def test_field_reads_assigned_words_and_spelled_addresses():
    field = pii.SegmentField().learn(pii.example_lines())
    found = lambda text: [(s["kind"], text[s["start"] : s["end"]]) for s in pii.all_spans(text, field)]
    # all made up for this test
    assert found("my password=correcthorse is old") == [("secret", "password=correcthorse")]
    assert found("write to ann @ example.org today") == [("email", "ann @ example.org")]
    assert found("write to ann at example dot org today") == [("email", "ann at example dot org")]
    assert found("the dot on the map and a secret: nobody came at 9 or 10") == []


def test_best_segmentation_equals_the_best_of_all():
    r = random.Random(7)
    field = pii.SegmentField().learn(pii.example_lines(60))

    def splits(start, n):
        if start == n:
            yield []
        for end in range(start + 1, min(n, start + pii.SEGMENT) + 1):
            for kind in pii.KINDS if end - start > 1 else ("", *pii.KINDS):
                for rest in splits(end, n):
                    yield [(start, end, kind), *rest]

    for _ in range(12):
        words = [r.choice(["call", "555", "(988)", "a", "@", "b.org", "at", "dot"]) for _ in range(4)]
        score = {(a, b, k): s for a, b, k, _, s in field._scored(field.candidates(words))}
        total = lambda cut: sum(score[s] for s in cut)
        best = field.best(words)
        whole = best + [(i, i + 1, "") for i in range(4) if not any(a <= i < b for a, b, _ in best)]
        assert abs(total(whole) - max(map(total, splits(0, 4)))) < 1e-9


def test_long_runs_take_linear_time():
    field = pii.SegmentField().learn(pii.example_lines(60))
    for text in ("7" * 1_000_000, "7 " * 20_000, "a@" * 20_000, "1." * 100_000, "x" * 1_000_000 + "@"):
        start = time.process_time()
        pii.all_spans(text, field)
        assert time.process_time() - start < 30


def test_blocks_reach_aliases_and_explicit_allows_stay(spark):
    page = lambda i, url, html=None: (i, url, html)
    pages = spark.createDataFrame([
        page(1, "http://a.org/x", '<link rel="canonical" href="http://bad.net/fr/1">'),
        page(2, "http://b.org/y?q=1", "<META http-equiv='refresh' content='0; url=http://a.org/x'>"),
        page(3, "http://www.example.com/en/2", '<link href=http://bad.net/fr/1 rel=canonical>'),
        page(4, "HTTP://M.Example.COM/en/3#top"), page(5, "http://c.org"), page(6, None), page(7, "no scheme"), page(5, "http://c.org"), page(8, "http://net/es"),
    ], "page_id long, url string, html string")
    rules = spark.createDataFrame(queries.URL_RULES, url_filters.RULE_SCHEMA)
    rows = url_filters.judge_urls(pages, rules, url_filters.page_links(pages)).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in rows if r.page_id < 5) == [
        (1, "a.org", "/x", None, "block"), (2, "b.org", "/y", None, "block"),
        (3, "www.example.com", "/en/2", "www.example.com/en/", "allow"), (4, "m.example.com", "/en/3", "example.com/en/", "block"),
    ]
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in rows if r.page_id > 4) == [
        (5, "c.org", "", None, "allow"), (5, "c.org", "", None, "allow"), (6, "", "", None, "allow"), (7, "", "", None, "allow"), (8, "net", "/es", None, "allow"),
    ]
    assert url_filters.judge_urls(pages, rules.limit(0), url_filters.page_links(pages.limit(0))).where("verdict = 'block'").count() == 0
