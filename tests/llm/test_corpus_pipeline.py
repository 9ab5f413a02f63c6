"""Stages of the corpus pipeline on small made-up documents."""

import hashlib
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def words(seed, n=60):
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeinorst") for _ in range(6)) for _ in range(n))


def test_rows_with_null_or_repeated_ids_are_judged_by_their_text(spark, tmp_path):
    a, b, c, d = map(words, range(4))
    docs = spark.createDataFrame([(None, a, "x"), (None, b, "x"), (5, b, "x"), (5, b, "x"), (7, c, "x"), (7, d, "x"), (None, d, "x")], SCHEMA)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [(None, a, "x"), (5, b, "x"), (7, c, "x"), (7, d, "x")]))
    spark.createDataFrame([(1, a), (2, c)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.uncontaminated(spark, kept, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted([b, d])


def test_only_accepted_languages_stay(spark):
    english, german = "the house and the garden of the old man", "das Haus und der Garten des alten Mannes"
    docs = spark.createDataFrame([(i, t, k) for i, (t, k) in enumerate([(english, "en"), (german, "de")] * 5 + [("12 34", None)])], SCHEMA)
    texts = lambda **options: {r.text for r in corpus_pipeline.known_language(spark, docs, "", **options).collect()}
    assert texts() == {english, german}
    assert texts(languages=["de"]) == {german}


def test_token_ids_are_decoded_again(spark):
    texts = ["Grüße, 12 x", "", "a  b\n"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    rows = corpus_pipeline.tokens(spark, docs, "").collect()
    assert {r.text: r.decoded_sha256 for r in rows} == {t: hashlib.sha256(t.encode()).hexdigest() for t in texts}
