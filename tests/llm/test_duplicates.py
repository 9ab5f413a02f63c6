"""Near-duplicates, shared passages and benchmark contamination against brute force."""

import random
import re

import numpy as np
import xxhash

from tickerlake.llm.decontamination import contamination
from tickerlake.llm.embedding_dedup import near_vectors
from tickerlake.llm.line_dedup import remove_shared_passages, windows
from tickerlake.llm.simhash import near_duplicates, near_pairs


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def groups(nodes, linked):
    """Smallest node reachable from each one."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            if (low[a], low[b]) != (m, m):
                low[a] = low[b] = m
                changed = True
    return low


def print_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_simhash_groups(spark):
    r = random.Random(3)
    base = [" ".join(r.choice(["a", "Bé", "c,", "dd", "e"]) for _ in range(60)) for _ in range(40)]
    # one changed word makes a near copy
    texts = [None, "", " \t", "One"] + base + [b + " x" for b in base] + base[:5]
    rows = near_duplicates(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    prints = [print_of(t) for t in texts]
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = groups(range(len(texts)), linked)
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in rows} == {i: (prints[i], expected[i]) for i in range(len(texts))}


def test_fingerprint_variants_are_not_broadcast(spark):
    prints = spark.createDataFrame([(0,), (15,), (31,), (-1,)], "fingerprint long")
    pairs = near_pairs(prints, 4)
    assert {tuple(p) for p in pairs.collect()} == {(0, 15), (15, 31)}
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_contamination_finds_every_window(spark):
    r = random.Random(4)
    text = lambda n: " ".join(r.choice(["a", "b", "ß", "C", "1"]) for _ in range(r.randint(0, n)))
    docs = [(i, text(60)) for i in range(120)] + [(1, None), (2, ""), (3, "..."), (3, "...")]
    tests = [(i, text(14)) for i in range(50)] + [(5, None), (6, "q w e r t z u i o p"), (6, "q w e r t z u i o p")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = {}
    for i, t in tests:
        w = words(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(i))
    expected = []
    for i, t in docs:
        w, hit, items = words(t), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                found = windows.get(tuple(w[k : k + size]))
                if found:
                    hit |= set(range(k, k + size))
                    items |= found
        expected.append((i, len(w), len(hit), sorted(items)))
    rows = contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(tests, "item_id long, text string"))
    assert sorted(map(repr, (tuple(r) for r in rows.collect()))) == sorted(map(repr, expected))
    nothing = contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string"))
    assert {r.n_hit for r in nothing.collect()} == {0}


def test_embedding_links(spark):
    r = np.random.default_rng(6)
    base = r.normal(size=(200, 16))
    vectors = np.concatenate([base, base[:60] + 0.05 * r.normal(size=(60, 16)), base[:1] + 0.01 * r.normal(size=(40, 16))])
    rows = [(i, v.tolist(), int(i % 200 % 3)) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, vectors[0].tolist(), None)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = units @ units.T >= 0.93
    linked = [(i, j) for i in range(len(rows)) for j in range(len(rows)) if i != j and close[i, j] and rows[i][2] == rows[j][2]]
    low = groups(range(len(rows)), linked)
    found = sum(got[i][0] for i in range(len(rows)))
    assert found <= len(linked) and found >= 0.9 * len(linked)
    assert np.mean([got[i][1] == low[i] for i in range(len(rows))]) >= 0.9
    assert all(got[i] == (0, i) for i, *_ in odd)


def test_vectors_of_every_length_are_linked(spark):
    r = np.random.default_rng(7)
    rows = [(i, r.normal(size=16).tolist(), "a") for i in range(20)]
    rows += [(100 + i, v, label) for i, (v, label) in enumerate([([1.0, 2.0, 3.0], "a"), ([1.0, 2.0, 3.1], "a"), ([1.0, 2.0, 3.0], "b"), ([5.0], "a"), ([4.0], "a"), ([-4.0], "a")])]
    more = r.normal(size=(300, 8))
    rows += [(1000 + i, v.tolist(), "a") for i, v in enumerate(np.concatenate([more, more]))]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()}
    assert [got[i] for i in range(100, 106)] == [(1, 100), (1, 100), (0, 102), (1, 103), (1, 103), (0, 105)]
    assert all(got[1300 + i][0] and got[1300 + i][1] == got[1000 + i][1] for i in range(300))


def test_shared_passages_keep_their_first_copy(spark):
    r = random.Random(8)
    line = lambda n: " ".join("".join(r.choice("aeinorst") for _ in range(5)) for _ in range(n))
    passage = "\n".join(line(20) for _ in range(3))
    heading = line(4)
    docs = [(i, f"{heading}\n{line(30)}\n{passage}\n{line(25)}") for i in range(1, 6)] + [(i, f"{heading}\n{line(40)}") for i in range(10, 15)]
    whole = line(60)
    docs += [(20, whole), (21, whole), (22, None), (23, ""), (24, "\n\n"), (20, whole)]
    rows = remove_shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    texts = {r.doc_id: r.text for r in rows}
    assert len(rows) == len(docs) and passage in texts[1] and texts[20] == whole and texts[21] == ""
    for i, t in docs:
        if 1 < i < 6:
            assert texts[i] == t.replace(passage + "\n", "")
        elif i != 21:
            assert texts[i] == t


def test_hard_wrapped_passages_are_found_whole(spark):
    r = random.Random(9)
    line = lambda n: " ".join("".join(r.choice("aeinorst") for _ in range(5)) for _ in range(n))
    docs, expected = [], {}
    for i in range(0, 300, 3):
        passage = [line(r.randint(5, 10)) for _ in range(r.randint(8, 12))]
        for copy in range(3):
            before, after = ([line(r.randint(1, 11)) for _ in range(r.randint(0, 4))] for _ in range(2))
            docs.append((i + copy, "\n".join(before + passage + after)))
            expected[i + copy] = "\n".join(before + (after if copy else passage + after))
    same, short = line(10), "\n".join(line(13) for _ in range(3))
    docs += [(400, "\n".join([same] * 12)), (401, short), (402, short)]
    expected |= {400: "\n".join([same] * 4), 401: short, 402: short}
    rows = remove_shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == expected


def test_shared_passages_beside_columns_of_any_name(spark):
    passage = "\n".join(" ".join(f"{word}{i}" for i in range(25)) for word in "ab")
    schema = "doc_id long, text string, found int, _found int, key int, row int, `a.b` int, Lines_Removed string"
    docs = spark.createDataFrame([(i, f"{passage}\nend {i}", 1, 2, 3, 4, 5, "6") for i in range(3)], schema)
    rows = remove_shared_passages(docs).orderBy("doc_id").collect()
    assert [(r.text, r.lines_removed) for r in rows] == [(f"{passage}\nend 0", 0), ("end 1", 2), ("end 2", 2)]
    assert {tuple(r)[2:7] for r in rows} == {(1, 2, 3, 4, 5)}
    assert remove_shared_passages(docs.limit(0)).count() == 0


def test_window_hash_depends_on_every_line():
    lines = [f"{i} b c d e f g h i j" for i in range(8)]
    hashes = lambda lines: {(low, end): h for h, low, end in windows(lines, [10] * len(lines))}
    before = hashes(lines)
    assert set(before) == {(i, i + 4) for i in range(5)}
    for i in range(8):
        after = hashes([*lines[:i], "other", *lines[i + 1 :]])
        assert {w for w in before if before[w] != after[w]} == {(low, end) for low, end in before if low <= i < end}
