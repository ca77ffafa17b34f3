"""Stages from raw to packed documents on small invented tables."""

import random

import corpus_pipeline


def test_near_copies_go_but_rows_without_own_id_stay(spark):
    # Random words made up for the test.
    rnd = random.Random(3)
    texts = [" ".join("".join(rnd.choices("abdeiklmnorst", k=5)) for _ in range(60)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (9, texts[4] + " end"), (3, texts[5] + " end"), (5, texts[5]), (6, None)]
    docs = spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, lang string").repartition(3)
    got = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(str, got.collect())) == sorted(str(r) for r in docs.collect() if (r["doc_id"], r["text"]) not in [rows[5], rows[7]])


def test_texts_of_unknown_languages_go(spark):
    # Made up for the test: three languages of random syllables, one of them without labelled rows.
    rnd = random.Random(6)
    syllables = {"a": "bel dor fan gar hol ker", "b": "шта мор вел гри дан кус", "new": "xyq zuu wij qaa jix vuz"}
    prose = lambda lang, n: " ".join("".join(rnd.choices(syllables[lang].split(), k=rnd.randint(1, 4))) for _ in range(n))
    rows = [(k, prose("ab"[k % 2], rnd.randint(40, 300)), "ab"[k % 2] if k % 5 else None) for k in range(400)]
    rows += [(k, prose("new", rnd.randint(40, 300)), None) for k in range(400, 440)] + [(440, None, "a"), (441, "123 !", None), (None, rows[0][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    found = {r.doc_id: r.lang for r in kept.collect()}
    assert not [k for k in found if k is not None and k >= 400] and None in found
    assert len(found) >= 397 and all(lang == "ab"[k % 2] for k, lang in found.items() if k is not None)
    assert corpus_pipeline.known_language(spark, docs.limit(0), "").count() == 0


def test_all_stages_on_odd_documents(spark):
    rows = [(1, "the same line\nof text that is long enough to stay here\n", "en", "web", 50), (1, "the same line\nof text that is long enough to stay here\n", "en", "web", 50),
            (None, "another text with a password: hunter22x in it", "en", None, 9), (2, None, None, None, None), (3, "", "en", "web", 0), (4, "漢字仮名交文", "ja", "web", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for start in (docs, docs.limit(0)):
        left = start
        for name, stage in corpus_pipeline.STAGES:
            left = stage(spark, left, "").checkpoint()
            if name != "packing":
                assert left.columns == docs.columns
            assert start is not docs or left.count() > 0
    assert left.count() == 0 and {"sequence_id", "offset", "length"} <= set(left.columns)
