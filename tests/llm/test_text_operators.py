"""Text operators against brute force on small invented documents with copies, edits and odd rows."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadcast.llm import (document_fingerprints, language, line_dedup, merge_tokens, near_documents, packing, paragraphs,
                          repeated_bytes, surrogates)
from loadcast.llm.lines import HashedLines
from loadcast.llm.shingles import lowest_shingles, shingle_sets


def invented_documents():
    """Random words (made up for the test): fresh texts, exact copies, edited copies and shared passages."""
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abdeiklmnorstuöж") for _ in range(rnd.randint(2, 7))) for _ in range(900)]
    line = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    passage, texts = line(60), []
    for k in range(120):
        if k % 4 == 1:
            texts.append(rnd.choice(texts))
        elif k % 4 == 2:
            old = rnd.choice(texts).split(" ")
            old[rnd.randrange(len(old))] = rnd.choice(words)
            texts.append(" ".join(old))
        else:
            texts.append("\n".join([line(rnd.randint(1, 40)) for _ in range(rnd.randint(1, 6))] + [passage] * (k % 8 == 0)))
    short = ["tak to\nvon ab it os en\n漢字仮名交文", "Tak  to\n\nvon ab xx os en\n漢字仮名交文\nnew"]
    return [*texts, None, "", " \n ", "ab " * 300, "one", "One", "x" * 3000, *short]


TEXTS = invented_documents()
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like those that the operators add or use within.
    rows = [(k * 3, text, k % 5, "x") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, words int, component string").repartition(5)


def words_of(text):
    return WORD.findall((text or "").encode().lower())


def shingles(words, n):
    return frozenset(tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))) if words else frozenset()


def lowest_reachable(sets, percent):
    lowest = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and lowest[a] != lowest[b]:
                low, high = sorted((lowest[a], lowest[b]))
                lowest = [low if x == high else x for x in lowest]
    return lowest


def test_near_duplicates_equal_all_pairs(docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_documents.near_duplicates(docs, words=3, percent=85).collect()}
    sets = [shingles(words_of(text), 3) for text in TEXTS]
    assert got == {3 * k: (len(s), 3 * low, low == k) for k, (s, low) in enumerate(zip(sets, lowest_reachable(sets, 85)))}


def test_paragraphs_equal_all_pairs(docs):
    got = {r["doc_id"]: r["text"] for r in paragraphs.drop_repeated_paragraphs(docs).collect()}
    places = [(k, n) for k, text in enumerate(TEXTS) for n, line in enumerate((text or "").split("\n")) if words_of(line)]
    lowest = lowest_reachable([shingles(words_of(TEXTS[k].split("\n")[n]), 5) for k, n in places], 80)
    gone = {place for at, place in enumerate(places) if lowest[at] != at}
    assert gone and got == {3 * k: None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (k, n) not in gone) for k, text in enumerate(TEXTS)}


def test_passage_copied_into_another_paragraph_goes(spark):
    rnd = random.Random(8)
    sentence = lambda: " ".join("".join(rnd.choices("abdeiklmnorst", k=5)) for _ in range(12)) + "."
    own, passage = [sentence() for _ in range(12)], " ".join([*(sentence() for _ in range(3)), "No.", sentence()])
    rows = [(1, " ".join([*own[:4], passage, *own[4:6]])), (2, " ".join([*own[6:8], passage, *own[8:12]]) + "\nlast line"), (3, f"first\n{passage}\nlast"), (4, None)]
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in paragraphs.drop_repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 1, 0), 2: (" ".join(own[6:12]) + "\nlast line", 2, 0), 3: ("first\nlast", 3, 1), 4: (None, 0, 0)}


def test_lines_equal_comparison_with_all_earlier_ones(docs):
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_removed"]
    got, seen, want = {r["doc_id"]: r["text"] for r in found.collect()}, [], {}
    for k, text in enumerate(TEXTS):
        left = []
        for line in (text or "").split("\n"):
            words = words_of(line)
            close = lambda old: len(words) >= 5 <= len(old) and line_dedup.one_edit_apart(b" ".join(words).decode(), b" ".join(old).decode())
            if not words or not any(old == words or close(old) for old in seen):
                left.append(line)
            seen.append(words)
        want[3 * k] = None if text is None else "\n".join(left)
    assert got == want


@pytest.mark.parametrize("hot_runs", [10_000, 2])
def test_repeated_bytes_equal_a_set_of_all_windows(docs, hot_runs):
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in repeated_bytes.drop_repeated_bytes(docs, hot_runs=hot_runs).collect()}
    seen, want = set(), {}
    for k, text in enumerate(TEXTS):
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 99):
            if (window := data[at:at + 100]) in seen:
                gone.update(range(at, at + 100))
            seen.add(window)
        want[3 * k] = (len(data), len(gone), bytes(b for at, b in enumerate(data) if at not in gone))
    assert got == want


def test_pieces_hold_the_ids_of_the_library(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Random characters (made up for the test) around everything that the tokenizer treats specially.
    rnd = random.Random(8)
    signs = [*"abXY019'-.,<>|=/_ \t\n\x0b\x85\xa0éÉ\u0301\u0338İΣς漢😀", "<|endoftext|>", "<|EndOfText|>", "'s", "'LL", "don't "]
    texts = ["".join(rnd.choice(signs) for _ in range(rnd.randint(0, 150))) for _ in range(600)] + [None, "", TEXTS[0], TEXTS[0]]
    rows = packing.tokenized_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "word_bpe_49k.json", max_tokens=50).collect()
    want = set()
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 50):
            part = ids[start:start + 50]
            want.add((doc_id, start // 50, start, len(part), zlib.crc32(b"".join(k.to_bytes(4, "little") for k in part))))
    assert sorted(map(tuple, rows)) == sorted(want)


def test_packing_places_every_piece_once(docs):
    pieces = packing.tokenized_pieces(docs, "word_bpe_49k.json", max_tokens=256).checkpoint()
    sequences = {}
    for r in packing.pack(pieces, 256).collect():
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 256
    total = sum(n for places in sequences.values() for _, n in places)
    assert sum(map(len, sequences.values())) == pieces.count() and len(sequences) <= 1.05 * total / 256 + 1


def test_plan_uses_exact_complements():
    assert sorted(packing.plan_packing({7: 1, 3: 1, 5: 1, 2: 1, 1: 2, 9: 1}, 10)) == [((5, 2, 1), 1), ((7, 3), 1), ((9, 1), 1)]


def test_encoder_equals_the_library():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own, library, rnd = merge_tokens.PrefixEncoder(path), sentencepiece.SentencePieceProcessor(model_file=path), random.Random(2)
    texts = [t or "" for t in TEXTS] + ["".join(rnd.choice("aaabe  \n\t▁éö漢🎈\x00 01,.'then=-") for _ in range(rnd.randint(0, 50))) for _ in range(3000)]
    for text, ids in zip(texts, own.encode(texts)):
        want = library.encode(text)
        assert ids.tolist() == [1, *want, 2] and own.decode(ids) == library.decode(want), text


def test_language_on_held_out_sentences(spark):
    # Sentences made up for the test.
    parts = {"en": "the cat sat with an old man near this house and they talked about the weather".split(),
             "de": "der Hund lief durch den Wald und die Kinder spielten nicht mit einem alten Ball".split()}
    rnd = random.Random(1)
    rows = [(k, " ".join(rnd.choices(parts[lang], k=12)), lang) for k in range(200) for lang in [("en", "de")[k % 2]]]
    df = spark.createDataFrame([*rows, (900, None, "en"), (901, "123 !", "de"), (902, "", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(df.where("doc_id < 100 or doc_id >= 900"))
    got = {r["doc_id"]: r for r in language.predict_language(df, model).collect()}
    assert [got[k]["lang_pred"] for k in (900, 901, 902)] == ["und"] * 3
    assert sum(got[k]["lang_pred"] == lang for k, _, lang in rows[100:]) >= 98 and all(0 <= r["score"] <= 1 for r in got.values())


def test_surrogates_keep_kind_format_and_identity(spark):
    # Personal data and secrets made up for the test.
    text = "Mrs. Anna Keller, +1 (988) 555-2485, a.b1@mail.example.com, 4111 1111 1111 1111, token = \"06ab17ea4e\". Anna: 988-555-2485, 10.1.2.3, v 3.0."
    df = spark.createDataFrame([(1, text), (2, "Call 988-555-2485 now"), (3, None), (4, "")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in surrogates.replace_entities(df, "k").collect()}
    new = got[1]["text"]
    for old in ("Keller", "555-2485", "a.b1@mail", "4111 1111", "06ab17ea4e", "10.1.2.3"):
        assert old not in new
    assert "v 3.0." in new and new.startswith("Mrs. ") and got[3]["text"] is None and got[4]["text"] == ""
    numbers = re.findall(r"\d{3}\)? ?-?\d{3}-\d{4}", new + got[2]["text"])
    assert len(numbers) == 3 and len({re.sub(r"\D", "", n) for n in numbers}) == 1


@pytest.mark.parametrize("number, same", [
    # Numbers made up for the test.
    ("+33 1 42 68 53 00", "01 42 68 53 00"), ("+33 (0)1.42.68.53.00", "0142685300"), ("+34 912 345 678", "91 234 56 78"), ("0034 612 34 56 78", "612 345 678"),
    ("+49 30 901820", "030 901820"), ("+49 (0)171 1234567", "0171/123 45 67"), ("+49-30-901820", "(030) 901820"), ("+44 20 7946 0958", "020 7946 0958"),
    ("+1 (988) 555-2485", "988.555.2485")])
def test_phone_numbers_of_each_country(number, same):
    found = [surrogates.entities(f"Tel. {n}, 12") for n in (number, same)]
    assert [[(a, b, kind) for a, b, kind, _ in f] for f in found] == [[(5, 5 + len(n), "phone")] for n in (number, same)]
    value = found[0][0][3]
    assert value == found[1][0][3]
    new = surrogates.formatted(number, surrogates.surrogate("phone", value, "k", 0))
    assert new != number and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", number)


def test_phone_number_ends_before_an_ip_address():
    # Made up for the test.
    assert [kind for *_, kind, _ in surrogates.entities("+1 (826) 555-4081 190.137.223.204, +33 1 42 68 53 00 190.137.223.204")] == ["phone", "ip"] * 2


@pytest.mark.parametrize("text", ["01.02.2023 12:30", "2023-01-02 10:11:12", "01-02-2023", "1 912 345 678 people", "912.345.678", "v 3.0.12", "0.123456789", "1990-2000 345", "12345678", "0054994038693466"])
def test_other_numbers_are_no_phone_numbers(text):
    assert "phone" not in [kind for _, _, kind, _ in surrogates.entities(text)]


def test_masked_secrets_stay_and_names_keep_their_script(spark):
    # Made up for the test: masked and real secrets, and invented people.
    texts = ["Password: ********", "token = ......", "password: hunter22x", "Mrs Ελένη Παππά", "Mr 王伟", None, ""]
    rows = [(k, text, "a", 7) for k, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, _doc string, _version int")
    got = {r["doc_id"]: r for r in surrogates.replace_entities(df, "k").collect()}
    assert [got[k]["n_replaced"] for k in range(7)] == [0, 0, 1, 2, 1, 0, 0] and {(r["_doc"], r["_version"]) for r in got.values()} == {("a", 7)}
    assert [got[k]["text"] for k in (0, 1, 5, 6)] == [texts[k] for k in (0, 1, 5, 6)]
    assert re.fullmatch(r"Mrs [Ά-ώ]+ [Ά-ώ]+", got[3]["text"]) and re.fullmatch(r"Mr [一-鿿]{2}", got[4]["text"])
    assert not {"Ελένη", "Παππά", "王伟"} & set(" ".join(got[k]["text"] for k in (3, 4)).split())


def test_surrogates_grow_when_a_format_is_used_up(spark):
    rows = [("email", f"{chr(97 + a)}@{chr(97 + b)}.org") for a in range(26) for b in range(26)]
    found = surrogates.distinct_surrogates(spark.createDataFrame(rows, "kind string, value string"), "k").collect()
    new = {r["surrogate"] for r in found}
    assert len(found) == len(new) == len(rows) and not new & {value for _, value in rows}


def test_surrogates_stay_distinct_when_names_run_short(spark):
    rows = [("given_f_latin", f"Name{k}") for k in range(60)] + [("given_f_latin", "Anna")]
    found = surrogates.distinct_surrogates(spark.createDataFrame(rows, "kind string, value string"), "k").collect()
    assert len({r["surrogate"] for r in found}) == 61 and not {r["surrogate"] for r in found} & {v for _, v in rows}


def test_fingerprints_follow_the_edited_text(docs):
    got = {r["doc_id"]: r for r in document_fingerprints.edited_fingerprints(docs).collect()}
    order = sorted(got, reverse=True)
    for k, doc_id in enumerate(order):
        text, following = TEXTS[doc_id // 3] or "", TEXTS[order[(k + 1) % len(order)] // 3] or ""
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        assert got[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and got[doc_id]["n_chars"] == len(text)
    prints = {}
    for doc_id, r in got.items():
        assert prints.setdefault(TEXTS[doc_id // 3] or "", r["fingerprint"]) == r["fingerprint"]


@pytest.mark.parametrize("radius", [0, 3, 14])
def test_radius_search_finds_all_pairs(spark, radius):
    rnd = random.Random(4)
    base = [rnd.getrandbits(128) for _ in range(20)]
    values = sorted({b ^ sum(1 << bit for bit in rnd.sample(range(128), k)) for b in base for k in (*range(6), 8, 11, 14, 15)})
    prints = spark.createDataFrame([(f"{v:032x}",) for v in values], "fingerprint string")
    found = document_fingerprints.within_radius(prints.toDF("query"), prints, radius)
    got = {(r["query"], r["fingerprint"]) for r in found.collect()}
    assert got == {(f"{a:032x}", f"{b:032x}") for a in values for b in values if (a ^ b).bit_count() <= radius}


def test_near_fingerprints_find_texts_with_edited_words(spark):
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choices("abdeiklmnorstu", k=5))
    rows = []
    for k in range(60):
        words = [word() for _ in range(200)]
        for edits in (0, 1, 3):
            new = {at: word() for at in rnd.sample(range(200), edits)}
            rows.append((k, edits, " ".join(new.get(at, w) for at, w in enumerate(words))))
    prints = document_fingerprints.with_fingerprint(spark.createDataFrame(rows, "k int, edits int, text string")).collect()
    of = {r["fingerprint"]: (r["k"], r["edits"]) for r in prints}
    table = spark.createDataFrame([(p,) for p in of], "fingerprint string")
    queries = spark.createDataFrame([(r["fingerprint"],) for r in prints if r["edits"] == 0], "query string")
    found = document_fingerprints.within_radius(queries, table, document_fingerprints.radius_of(document_fingerprints.NEAR)).collect()
    pairs = [(of[r["query"]][0], *of[r["fingerprint"]]) for r in found]
    assert all(a == b for a, b, _ in pairs)
    assert sum(edits == 1 for *_, edits in pairs) >= 58 and sum(edits == 3 for *_, edits in pairs) >= 48


@pytest.mark.parametrize("operator", [
    near_documents.near_duplicates, paragraphs.drop_repeated_paragraphs, line_dedup.drop_repeated_lines, repeated_bytes.drop_repeated_bytes,
    lambda d: packing.pack(packing.tokenized_pieces(d, "word_bpe_49k.json")), lambda d: merge_tokens.token_digests(d, "piece_bpe_32k.model"),
    lambda d: surrogates.replace_entities(d, "k"), document_fingerprints.edited_fingerprints,
    lambda d: language.predict_language(d, language.fit_language_model(d.withColumn("lang", F.lit("en"))))])
def test_empty_tables_give_no_rows(docs, operator):
    assert operator(docs.where("doc_id < 0")).count() == 0


def test_linked_sets_share_one_of_their_lowest_shingles():
    rnd = random.Random(4)
    texts = ["", "one", "One two", "one  two"]
    for _ in range(40):
        words = [rnd.choice("abcdefgh") + str(rnd.randrange(40)) for _ in range(rnd.randrange(1, 60))]
        texts += [" ".join(words), " ".join([*words, "more"]), " ".join(words[1:])]
    hashed, sets = HashedLines(texts), shingle_sets(texts, 5)
    text, found = lowest_shingles(hashed.words, hashed.starts, hashed.ends, 5, 80)
    lowest = [set(found[text == k].tolist()) for k in range(len(texts))]
    assert all(low == set(s[:len(s) * 20 // 100 + 1].tolist()) for low, s in zip(lowest, sets))
    full = [set(s.tolist()) for s in sets]
    linked = [(a, b) for b in range(len(full)) for a in range(b) if full[b] and 100 * len(full[a] & full[b]) >= 80 * len(full[a] | full[b])]
    assert len(linked) > 40 and all(lowest[a] & lowest[b] for a, b in linked)


def test_paragraph_search_keeps_only_text_that_may_repeat(spark):
    rnd = random.Random(5)
    line = lambda: " ".join("".join(rnd.choices("abdeiklmnorst", k=6)) for _ in range(20))
    copied = line()
    docs = spark.createDataFrame([(k, f"{line()}\n{copied if k in (3, 7) else line()}") for k in range(30)], "doc_id long, text string")
    assert [r["line"] for r in paragraphs._possible_copies(docs, 5, 80, None).collect()] == [copied, copied]


def test_tokens_of_a_slice_take_little_memory():
    tokens = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = pa.array(["some words that come again and again " * 40_000])
    count = len(tokens.of(text)[0])
    tracemalloc.start()
    tokens.of(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * count
