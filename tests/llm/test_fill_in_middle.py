"""Fill-in-the-middle against its definition in plain Python, and the exact round trip."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from loadcast.llm.fill_in_middle import TextBlocks, fill_in_middle, original_text


def test_cuts_in_small_blocks():
    rnd = random.Random(1)
    for size in (1, 2, 7, 64):
        for _ in range(60):
            text = "".join(rnd.choice("aé漢😀\n\n") for _ in range(rnd.randint(0, 90)))
            units = re.findall(r"[^\n]*\n|[^\n]+", text)
            blocks = TextBlocks(text.encode(), size)
            assert (blocks.n_units, blocks.n_chars) == (len(units), len(text))
            for n in range(len(units) + 1):
                head = "".join(units[:n])
                assert blocks.cut(n) == (len(head.encode()), len(head))


def expected(doc_id, text, percent):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"9:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), output, text


def test_equals_definition(spark):
    rnd = random.Random(2)
    texts = ["".join(rnd.choice("ab é漢😀<S>\n\r\t") for _ in range(rnd.randint(1, 200))) for _ in range(80)]
    texts += [None, "", "\n", "one line", "with <M> inside", "<", "a\n<", "long line\n" * 5000, "x" * 20_000, *texts[:4]]
    rows = [(k, text, "x", 1) for k, text in enumerate(texts)] + [(3, "a\nb\nc", "x", 1), (None, "a\nb\nc", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, draws int").repartition(4)
    for percent in (100, 40):
        got = fill_in_middle(docs, seed="9", percent=percent).withColumn("restored", original_text())
        assert sorted(map(tuple, got.collect()), key=str) == sorted((expected(r[0], r[1], percent) for r in rows), key=str)
    assert fill_in_middle(docs.limit(0)).count() == 0
