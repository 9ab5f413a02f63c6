"""Phrases against plain counting, on small made-up texts."""

import random
import re
from collections import Counter

from tickerlake.llm import phrases


def expected(rows, least, top, longest=4):
    counts, total = {}, Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent, found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, []
        for p, a in frequent.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in frequent.items()):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up(seed, n):
    r = random.Random(seed)
    words = ["a", "B", "été", "x\xa0y", "d", "e", "in", "case", "of", "\x1c", "𝔘"]
    text = lambda: "".join(r.choices(words, k=1)[0] + r.choices([" ", "  ", "\t", ". ", "\n", " in case of "], [9, 1, 1, 1, 1, 3])[0] for _ in range(r.randint(0, 60)))
    return [(r.choice(["en", "en", "en", "de", None, "und"]), text()) for _ in range(n)]


def test_phrases_equal_plain_counting(spark):
    rows = made_up(1, 400) + [("en", None), (None, ""), ("de", " . , "), ("en", "the same line " * 400)]
    rows += rows[:50]
    docs = spark.createDataFrame([(*row, 7) for row in rows], "lang string, text string, n int").repartition(5)
    for least, top in ((30, 2000), (3, 25)):
        got = [tuple(r) for r in phrases.collocations(docs, least=least, top=top).collect()]
        assert len(got) > 20 and sorted(got) == expected(rows, least, top)


def test_wide_stripes_and_full_filters_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "WIDE", 40)
    monkeypatch.setattr(phrases, "LARGEST", 64)
    rows = made_up(2, 150)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert sorted(tuple(r) for r in phrases.collocations(docs, least=5).collect()) == expected(rows, 5, 2000)


def test_no_rows_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
