"""SimHash fingerprints of documents, and search for fingerprints within a Hamming radius.

Every pair of neighbouring words votes with its hash on each of 128 bits, as
often as it occurs; a fingerprint holds the majority of each bit.  All work is
done by DataFrame functions.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.sources.tables import read_table
from loadcast.workspace import materialize

BITS = 128
#: Cosine of the word pairs of near texts: three replaced words in a text of 200.
NEAR = 0.97
_LANES = 0x0000000100000001
_SEEDS = (17, 71)


def with_fingerprint(texts: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """The columns of ``texts`` other than ``text``, with the text's fingerprint (32 hexadecimal digits).

    Equal texts have equal fingerprints.  A null text counts as empty, and texts
    without a word have only zeros.  Rows that are equal in all columns are
    kept apart.
    """
    rest = [c for c in texts.columns if c != text]
    blank = F.translate(F.lower(F.coalesce(text, F.lit(""))), "\n\t\r", "   ")
    words = texts.select(*rest, F.monotonically_increasing_id().alias("_row"), F.split(blank, " ").alias("_words"))
    pairs = words.select(*rest, "_row", F.inline(F.arrays_zip(F.col("_words").alias("a"), F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1))).alias("b"))))
    hashed = pairs.select(*rest, "_row", (F.length("a") > 0).alias("_word"), *[F.xxhash64(F.lit(s), "a", "b").alias(f"_h{s}") for s in _SEEDS])
    # A sum holds the votes for bit k in its low half and for bit k + 32 in its high half.
    votes = [F.sum(F.when(F.col("_word"), F.shiftrightunsigned(f"_h{s}", k).bitwiseAND(F.lit(_LANES))).otherwise(F.lit(0))).alias(f"_v{s}_{k}")
             for s in _SEEDS for k in range(32)]
    summed = hashed.groupBy(*rest, "_row").agg(F.sum(F.col("_word").cast("long")).alias("_n"), *votes)

    def half(seed: int) -> Column:
        bits = F.lit(0).cast("long")
        for k in range(32):
            low, high = F.col(f"_v{seed}_{k}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"_v{seed}_{k}", 32)
            for votes_for, at in ((low, k), (high, k + 32)):
                value = (1 << at) - (1 << 64 if at == 63 else 0)
                bits = bits.bitwiseOR(F.when(votes_for * 2 > F.col("_n"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
        return F.lpad(F.hex(bits), 16, "0")

    return summed.select(*rest, F.lower(F.concat(*[half(s) for s in _SEEDS])).alias(name))


def _halves(print_: Column | str) -> list[Column]:
    return [F.conv(F.substring(print_, start, 16), 16, -10).cast("long") for start in (1, 17)]


def distance(left: Column | str, right: Column | str) -> Column:
    """In how many bits two fingerprints differ."""
    return sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(_halves(left), _halves(right))), F.lit(0))


def likeness(left: Column | str, right: Column | str) -> Column:
    """The cosine of the texts' word pairs that the fingerprints tell: 1 if equal, near 0 if unrelated."""
    return F.greatest(F.cos(distance(left, right) * (math.pi / BITS)), F.lit(0.0))


def radius_of(similarity: float, recall: float = 0.9) -> int:
    """The least radius that holds a pair of texts whose word pairs have the cosine ``similarity`` with probability ``recall``.

    Each bit of such a pair differs with probability acos(similarity) / pi.

    >>> radius_of(0.97)
    14
    """
    p, total = math.acos(similarity) / math.pi, 0.0
    for radius in range(BITS + 1):
        total += math.comb(BITS, radius) * p**radius * (1 - p) ** (BITS - radius)
        if total >= recall:
            return radius
    return BITS


def within_radius(queries: DataFrame, prints: DataFrame, radius: int) -> DataFrame:
    """All pairs of ``queries`` (query) and ``prints`` (fingerprint) that differ in at most ``radius`` bits.

    Both hold different fingerprints.  They are cut into so many blocks that in
    such a pair some block differs in at most two bits (pigeonhole).  Each
    query is looked up under all values that its blocks take with so few bits
    changed, so ``queries`` should be the smaller side.
    """
    digits = BITS // 4
    blocks = max(3, -(-(radius + 1) // 3))
    edges = [digits * k // blocks for k in range(blocks + 1)]

    def values(name: str) -> list[Column]:
        return [F.conv(F.substring(name, a + 1, b - a), 16, 10).cast("long") for a, b in zip(edges, edges[1:])]

    def changed(block: int, value: Column) -> Column:
        # The numbers of bits that blocks may differ in, each plus one, add up to radius + 1.
        most = (radius + 1) // blocks + (block < (radius + 1) % blocks) - 1
        width = 4 * (edges[block + 1] - edges[block])
        masks = [sum(1 << bit for bit in bits) for n in range(most + 1) for bits in combinations(range(width), n)]
        return F.transform(F.expr(f"cast(array({', '.join(f'{m}L' for m in masks)}) as array<bigint>)"),
                           lambda mask: F.struct(F.lit(block).alias("_block"), value.bitwiseXOR(mask).alias("_value")))

    asked = queries.select("query", F.inline(F.concat(*[changed(n, v) for n, v in enumerate(values("query"))])))
    listed = prints.select("fingerprint", F.inline(F.array(*[F.struct(F.lit(n).alias("_block"), v.alias("_value")) for n, v in enumerate(values("fingerprint"))])))
    # Both sides have many more rows than the tables that Spark judges their size by.
    met = asked.join(listed.hint("merge"), ["_block", "_value"])
    far = distance("query", "fingerprint")
    return met.select("query", "fingerprint", far.alias("distance")).where(F.col("distance") <= radius).distinct()


def with_next_text(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """``docs`` (doc_id, text) with doc_id and text of the next document by descending doc_id; after the last comes the first.

    Documents are dealt into ``parts`` ranges of doc_id, at least as many as the
    session shuffles into, and the first of each range is also sent to the end of
    the range before it, so texts move once.
    """
    parts = parts or max(200, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ids = docs.select("doc_id")
    bounds = sorted(set(ids.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)], 10_000)).first()[0] or []))
    part = F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b < F.col("doc_id"))) if bounds else F.lit(0)
    firsts = sorted((r[0], r[1]) for r in ids.groupBy(part.alias("part")).agg(F.max("doc_id")).collect())
    targets = [*(number for number, _ in firsts[1:]), *(number for number, _ in firsts[:1])]
    copies = [F.lit(x).cast(kind) for (_, first), target in zip(firsts, targets) if first is not None for x, kind in ((first, "long"), (target, "int"))]
    to = F.try_element_at(F.create_map(*copies), F.col("doc_id").cast("long")) if copies else F.lit(None).cast("int")
    places = F.array(F.struct(part.alias("part"), F.lit(False).alias("copy")), F.struct(to.alias("part"), F.lit(True).alias("copy")))
    dealt = docs.select("doc_id", "text", F.inline(F.filter(places, lambda p: p["part"].isNotNull())))
    order = Window.partitionBy("part").orderBy("copy", F.desc_nulls_last("doc_id"), "text")
    following = dealt.select("*", F.lead("doc_id").over(order).alias("next_id"), F.lead("text").over(order).alias("next_text"))
    return following.where("not copy").drop("part", "copy")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, and how alike they and the next document's are.

    In the edited text the last half of the characters (rounded down) is
    replaced by as many from the start of the next document.
    """
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    both = (with_next_text(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
            .select("doc_id", "next_id", n.cast("long").alias("n_chars"), "text", edited.alias("edited"), F.monotonically_increasing_id().alias("row")))
    texts = both.select("doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "row",
                        F.explode(F.map_from_arrays(F.array(F.lit(False), F.lit(True)), F.array("text", "edited"))).alias("is_edited", "text"))
    prints = materialize(with_fingerprint(texts), "fingerprints")
    own = prints.where("not is_edited").drop("is_edited")
    changed = prints.where("is_edited").select("row", F.col("fingerprint").alias("edited_fingerprint"))
    following = own.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("next_fingerprint"))
    return (own.join(changed, "row").join(following, "next_id", "left")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                    F.coalesce(likeness("fingerprint", "next_fingerprint"), F.lit(0.0)).alias("near_next")))


def fingerprints_of_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and their edited texts.

    For documents whose id is divisible by 100, n_near counts the other
    documents whose fingerprint is as close as those of texts with the
    similarity ``NEAR`` are.
    """
    found = materialize(edited_fingerprints(read_table(spark, tables, "documents")), "edited_fingerprints")
    prints = found.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    queries = found.where("doc_id % 100 = 0").select(F.col("fingerprint").alias("query")).distinct()
    near = within_radius(queries, prints.select("fingerprint"), radius_of(NEAR)).join(prints, "fingerprint").groupBy("query").agg((F.sum("copies") - 1).alias("n_near"))
    asked = found.where("doc_id % 100 = 0").join(near.withColumnRenamed("query", "fingerprint"), "fingerprint").select(*found.columns, "n_near")
    return asked.unionByName(found.where("doc_id is null or doc_id % 100 <> 0"), allowMissingColumns=True)
