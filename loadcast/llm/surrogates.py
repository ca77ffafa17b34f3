"""Replacing personal data and secrets with keyed surrogates of the same kind and format.

The same entity gets the same surrogate everywhere, and different entities get
different ones: surrogates are drawn from a keyed hash for the table of distinct
entities, and those that meet another surrogate or a real entity are drawn again.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.text_batches import slices
from loadcast.session import ship_package
from loadcast.sources.tables import read_table
from loadcast.workspace import materialize

#: Forms of address before a name, by gender.
TITLES = {"f": "Mrs Ms Miss Frau Madame Mme Señora Sra госпожа г-жа".split(), "m": "Mr Herr Monsieur Señor Sr господин г-н".split()}
#: Given names by script and gender.
GIVEN = {
    ("latin", "f"): "Alice Anna Carla Clara Diana Elena Emma Eva Irene Julia Laura Lena Maria Nina Nora Olivia Paula Rosa Sara Sofia".split(),
    ("latin", "m"): "Adam Albert Bruno Carlos Daniel David Emil Felix Hugo Jonas Leon Lucas Marco Martin Oscar Paul Robert Simon Thomas Victor".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга Софья Юлия".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Денис Иван Максим Олег Павел Роман Сергей".split(),
    ("greek", "f"): "Άννα Δήμητρα Ειρήνη Ελένη Ιωάννα Κατερίνα Μαρία Σοφία".split(),
    ("greek", "m"): "Ανδρέας Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παύλος Πέτρος".split(),
}
#: Syllables of invented family names by script.
SYLLABLES = {"latin": "bel dor fan gar hol ker lin mar nel por rin sol tam ver wim zan".split(),
             "cyrillic": "бел вар гор дан зор кал лен мар нор пет рад сол тим фед хол чер".split(),
             "greek": "βαρ δημ ζαν καλ κορ λεμ μαν μιχ νικ παλ ραλ σαρ ταν φιλ χατ".split()}

_TITLE = {title.lower(): gender for gender, titles in TITLES.items() for title in titles}
_NAME = r"[^\W\d_a-zß-öø-ÿа-я][^\W\d_]+(?:-[^\W\d_]+)?"
#: Calling codes of one and two digits; all others have three.
_CALLING_CODE = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_GAP = r"[ \u00a0\u202f./\u2011\u2013-]"
#: Telephone numbers, told from other numbers by their prefix, separators and count of digits.
_PHONE = "|".join([
    # Ten digits as in North America: +1 (988) 555-2485.
    r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    # International, 8 to 15 digits: +33 1 42 68 53 00, +49 (0)30 901820, 0034 912 345 678; an IP address or card number is no part of one.
    rf"(?<![\w.+])(?!\d{{16}})(?:\+ ?|00)[1-9](?:(?! \d{{1,3}}(?:\.\d{{1,3}}){{3}}(?![.\d])){_GAP}{{0,2}}\(?\d\)?){{7,14}}(?!\d)",
    # Ten digits in pairs as in France: 01 42 68 53 00.
    rf"(?<![\w.+])0[1-9](?P<pair>{_GAP}?)\d\d(?:(?P=pair)\d\d){{3}}(?!\d)",
    # Area code with a leading zero as in Germany, 8 to 13 digits: 030 901820, (0171) 123 45 67, 030/90 18 20.
    r"(?<![\w.+-])(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?[/-] ?| ))\d{2,}(?:[ -]?\d){3,7}(?!\d)",
    # Nine digits in groups as in Spain: 912 345 678, 91 234 56 78, 612 34 56 78.
    r"(?<![\w.,+-])(?<!\d )[6-9](?:\d\d(?P<three>[ -])\d{3}(?P=three)\d{3}|\d\d(?P<two>[ -])\d\d(?P=two)\d\d(?P=two)\d\d|\d(?P<area>[ -])\d{3}(?P=area)\d\d(?P=area)\d\d)(?![ -]?\d)",
])
_ENTITY = re.compile("|".join([
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)",
    r"(?P<secret>\b(?:AKIA[0-9A-Z]{12,}|gh[pousr]_[0-9A-Za-z]{20,}))",
    r"(?P<assigned>\b(?i:password|passwd|token|secret|api_?key)\s*[=:]\s*[\"']?(?P<value>[^\s\"']{6,}))",
    r"(?P<iban>\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b)",
    r"(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))",
    rf"(?P<phone>{_PHONE})",
    r"(?P<card>(?<![\w.])\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}(?!\d))",
    r"(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d))",
    rf"(?P<person>\b(?P<title>{'|'.join(sorted(map(re.escape, sum(TITLES.values(), [])), key=len, reverse=True))})\.? (?P<first>{_NAME})(?: (?P<last>{_NAME}))?)",
]))
_KINDS = ("email", "secret", "assigned", "iban", "ssn", "phone", "card", "ip", "person")
#: Texts without a match hold no entity (Java syntax).
_HINT = r"[0-9@]|(?i:password|passwd|token|secret|api_?key)|\b(?:" + "|".join(sum(TITLES.values(), [])) + r")\b"


def _script(word: str) -> str:
    script = unicodedata.name(word[0], "").partition(" ")[0].lower()
    return script if script in SYLLABLES else "other"


def _neighbours(letter: str) -> str:
    """Letters of the same case that stand near ``letter`` in Unicode, so mostly of its script.

    >>> _neighbours("Ա")
    'ԱԲԳԴԵԶԷԸԹԺԻԼԽԾԿ'
    """
    block = ord(letter) & ~31
    near = [chr(code) for code in range(block, block + 32)]
    return "".join(c for c in near if c.isalpha() and c.isupper() == letter.isupper()) or letter


def national_number(phone: str) -> str:
    """The digits of a telephone number without calling code and leading zeros.

    >>> national_number("+49 (0)30 901820"), national_number("030/901820")
    ('30901820', '30901820')
    """
    digits = re.sub(r"\D", "", phone)
    if phone.startswith(("+", "00")):
        digits = re.sub(rf"^(?:00)?{_CALLING_CODE}", "", digits)
    return digits.lstrip("0") or digits


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """start, end, kind and canonical value of each entity, in order.

    Numbers are canonical without separators, a phone number without
    calling code and leading zeros, e-mail addresses in lower case.  A name without its title counts
    where the text has it with one too.
    """
    found, names = [], {}
    for m in _ENTITY.finditer(text):
        kind = next(k for k in _KINDS if m[k] is not None)
        if kind == "person":
            gender = _TITLE[m["title"].lower()]
            parts = [("last", "family")] if m["last"] is None else [("first", f"given_{gender}"), ("last", "family")]
            if m["last"] is None:
                parts = [("first", "family")]
            for group, part in parts:
                names.setdefault(m[group], f"{part}_{_script(m[group])}")
        elif kind == "assigned":
            # A masked secret (********) has nothing to replace.
            if any(c.isalnum() for c in m["value"]):
                found.append((*m.span("value"), "secret", m["value"]))
        else:
            value = m[0].lower() if kind == "email" else m[0] if kind in ("ip", "secret") else re.sub(r"[^0-9A-Za-z]", "", m[0])
            found.append((*m.span(), kind, national_number(m[0]) if kind == "phone" else value))
    if names:
        mention = re.compile(r"\b(?:" + "|".join(map(re.escape, sorted(names, key=len, reverse=True))) + r")\b")
        taken = [(a, b) for a, b, *_ in found]
        found += [(*m.span(), names[m[0]], m[0]) for m in mention.finditer(text) if not any(a < m.end() and m.start() < b for a, b in taken)]
    return sorted(found)


def surrogate(kind: str, value: str, key: str, attempt: int) -> str:
    """A value of the same kind and shape, the same for the same arguments.

    Every fourth attempt makes it a part longer, so the supply does not end.
    """
    def numbers():
        block = 0
        while True:
            yield from hashlib.blake2b(f"{kind}\0{value}\0{attempt}\0{block}".encode(), key=key.encode()[:64]).digest()
            block += 1

    draw = numbers()
    pick = lambda options: options[(next(draw) << 8 | next(draw)) % len(options)]
    if kind.startswith(("given", "family")):
        script = kind.rpartition("_")[2]
        if script == "other":
            return "".join(pick(_neighbours(c)) if c.isalpha() else c for c in value + value[-1] * (attempt // 4))
        if kind.startswith("given"):
            return "-".join(pick(GIVEN[script, kind[6]]) for _ in range(1 + attempt // 4))
        return "".join(pick(SYLLABLES[script]) for _ in range(3 + attempt // 4)).capitalize()
    if kind == "ip":
        return ".".join(str(pick(range(1, 255))) for _ in range(4))
    hexadecimal = re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value) and kind == "secret"
    letters = "abcdef" if hexadecimal else "abcdefghijklmnopqrstuvwxyz"
    kept = {"card": 1, "iban": 2, "secret": 4 if value.startswith(("AKIA", "gh")) else 0}.get(kind, 0)
    end = value.rindex(".") if kind == "email" else len(value)
    new = [c if k < kept or k >= end or not c.isalnum() else pick("0123456789") if c.isdigit() else pick(letters.upper() if c.isupper() else letters)
           for k, c in enumerate(value)]
    new[end:end] = [pick("0123456789" if value[:end].isdigit() else letters) for _ in range(attempt // 4)]
    if kind == "card" and _luhn(value) == 0:
        new[-1] = "0"
        new[-1] = str(-_luhn("".join(new)) % 10)
    return "".join(new)


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10


def formatted(original: str, new: str) -> str:
    """``new`` with the separators, prefix and letter case of ``original``."""
    if len(new) != len(original) and sum(c.isalnum() for c in original) >= len(new) and new.isalnum() and not original.isalpha():
        left = list(new)
        out = [left.pop() if c.isalnum() and left else c for c in reversed(original)]
        return "".join(reversed(out))
    return new.upper() if original.isupper() and len(original) > 1 else new


def distinct_surrogates(found: DataFrame, key: str) -> DataFrame:
    """kind, value and surrogate for the distinct entities of ``found``; no two of a kind share one, none is a real one."""
    def draw(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("kind", "value", "attempt")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([surrogate(k, v, key, a) for k, v, a in rows], pa.string())], [*batch.schema.names, "surrogate"])

    state = found.select("kind", "value").distinct().select("*", F.lit(0).alias("attempt"), F.lit(True).alias("moved"))
    while True:
        drawn = materialize(state.mapInArrow(draw, "kind string, value string, attempt int, moved boolean, surrogate string"), "surrogates")
        # Of those that share a surrogate, one that had it before keeps it.
        owner = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("moved", "value")).alias("owner"))
        real = drawn.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        lost = F.coalesce("real", F.lit(False)) | (F.col("owner.value") != F.col("value"))
        judged = materialize(drawn.join(owner, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left").select("kind", "value", "attempt", lost.alias("moved")), "collisions")
        if judged.where("moved").isEmpty():
            return drawn.select("kind", "value", "surrogate")
        state = judged.withColumn("attempt", F.col("attempt") + F.col("moved").cast("int"))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (doc_id, text) with surrogates in text, and n_replaced.

    Other columns stay; a column n_replaced is replaced.  Null texts stay null.
    A masked secret without letters or digits stays as it is.
    The key decides the surrogates, so keep it as secret as the originals.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_replaced")
    names, own = docs.columns, [f"_{n}" for n in range(len(docs.columns))]
    text_at = names.index("text")
    kinds = [kind for _, kind in docs.dtypes]
    # Numbered columns cannot clash with those used within.
    docs = docs.toDF(*own).withColumnRenamed(own[text_at], "text").withColumnRenamed(own[names.index("doc_id")], "doc_id")
    within = docs.columns
    hinted = F.coalesce(F.col("text").rlike(_HINT), F.lit(False))
    keyed = docs.where(hinted).select("*", F.xxhash64("text").alias("_version"), F.xxhash64("doc_id").alias("_doc"))

    def find(batches):
        for batch in slices(batches):
            rows = [(doc, version, kind, value) for doc, version, text in zip(*(batch.column(c).to_pylist() for c in ("_doc", "_version", "text")))
                    for kind, value in {(kind, value) for _, _, kind, value in entities(text)}]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                             ["_doc", "_version", "kind", "value"])

    found = materialize(keyed.select("_doc", "_version", "text").mapInArrow(find, "_doc long, _version long, kind string, value string").distinct(), "entities")
    known = found.join(distinct_surrogates(found, key), ["kind", "value"])
    listed = known.groupBy("_doc", "_version").agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("_known"))

    def replace(batches):
        for batch in slices(batches):
            texts, counts = [], []
            for text, listed in zip(batch.column("text").to_pylist(), batch.column("_known").to_pylist()):
                new = {(x["kind"], x["value"]): x["surrogate"] for x in listed or ()}
                parts, at, count = [], 0, 0
                for start, end, kind, value in entities(text) if new else ():
                    if start >= at:
                        parts += [text[at:start], formatted(text[start:end], new[kind, value])]
                        at, count = end, count + 1
                texts.append("".join([*parts, text[at:]]))
                counts.append(count)
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in within]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int32())], [*within, "n_replaced"])

    schema = ", ".join([*(f"`{c}` {t}" for c, t in zip(within, kinds)), "n_replaced int"])
    replaced = keyed.join(listed, ["_doc", "_version"], "left").select(*within, "_known").mapInArrow(replace, schema)
    return replaced.unionByName(docs.where(~hinted).withColumn("n_replaced", F.lit(0))).toDF(*names, "n_replaced")


def documents_with_surrogates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its personal data and secrets replaced."""
    return replace_entities(read_table(spark, tables, "documents").select("doc_id", "text"), key="surrogates of the document table")
