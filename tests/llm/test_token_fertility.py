"""Word measures against brute force, and bands that reject odd text and keep usual text."""

import os
import random
import re
from collections import Counter

from loadcast.llm.token_fertility import documents_by_quality, judged_documents


def by_definition(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {k + j for k, w in enumerate(windows) if w in often for j in range(3)}
    lines, repeats = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)


def test_measures_and_verdicts(spark):
    # Random prose made up for the test; a few texts are full of symbols or of characters that the vocabulary lacks.
    rnd = random.Random(4)
    words = ["the", "house", "water", "is", "of", "river", "green", "and", "walk", "stone", "people", "under", "light", "a", "to"] + [f"w{k}ord" for k in range(60)]
    prose = lambda n: " ".join(rnd.choice(words) + rnd.choice(["", "", "", ",", ".\n"]) for _ in range(n))
    usual = [prose(rnd.randint(300, 500)) for _ in range(150)]
    odd = ["".join(f"{w}{rnd.choice(['###', '$$$', '&&&'])} " for w in prose(300).split()), " ".join("𓀀𓁐𓂀"[rnd.randrange(3)] * rnd.randint(1, 4) + str(k) for k in range(300))]
    failing = [None, "", "\n \t", "too short", "one two three four five " * 40, "line of text\n" * 60]
    copies = [usual[0]] * 200
    texts = [*usual, *odd, *failing, *copies, " non breaking\x0bline " * 3]
    rows = [(k, text, "en" if k % 3 else None, 1) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, size int").repartition(5)
    got = {r.doc_id: r for r in judged_documents(docs).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        r, expected = got[k], by_definition(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
    verdict = lambda some, first: [got[first + k].kept for k in range(len(some))]
    assert sum(verdict(usual, 0)) >= 0.97 * len(usual)
    assert not any(verdict(odd + failing, len(usual)))
    assert judged_documents(docs.limit(0)).count() == 0


def test_clean_documents_stay_and_junk_goes(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    judged = documents_by_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("n_words >= 50")
    kept = {r[0]: r[1] for r in judged.selectExpr("quality", "double(kept) as kept").groupBy("quality").avg("kept").collect()}
    assert kept[1] > 0.98 and kept[0] < 0.35
