"""The prefix trie of conversations: which turns they share from the start, and what a cache of prefixes would save.

Conversations are dealt out in shards, ranges of neighbouring conv_ids of bounded
size.  A shard indexes each (position, turn) by a bitset of its conversations.
Going down the trie, the members of a node that go on with a turn are the
intersection of the node's bitset with that posting.  Nodes of all shards are
then merged by a hash of their path; a common prefix has one row per shard, so no
task holds its conversations.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.session import ship_package
from loadcast.workspace import materialize

#: A shard ends after so many conversations or turns; a longer conversation is a shard of its own.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 1 << 17
ROOT = bytes(16)
WORD = r"[^\x20\x09-\x0D]+"


def trie_nodes(ids: list[int], turns: list[list[bytes]]) -> Iterator[tuple[bytes, bytes | None, int, bytes | None, int, int, list[int]]]:
    """The nodes of one shard: path, parent's path, depth, last turn, smallest member, number of members, and members that end there.

    ``ids`` are ascending; ``turns`` holds a digest for each turn of each conversation.
    """
    postings: dict[int, dict[bytes, int]] = defaultdict(lambda: defaultdict(int))
    ended: dict[int, int] = defaultdict(int)
    for number, conversation in enumerate(turns):
        for position, turn in enumerate(conversation):
            postings[position][turn] |= 1 << number
        ended[len(conversation)] |= 1 << number
    lowest = lambda bits: (bits & -bits).bit_length() - 1

    open_ = [(ROOT, None, 0, None, (1 << len(ids)) - 1)] if ids else []
    while open_:
        path, parent, depth, last, members = open_.pop()
        ends = members & ended[depth]
        rest, ending = members ^ ends, []
        while ends:
            ending.append(ids[lowest(ends)])
            ends &= ends - 1
        yield path, parent, depth, last, ids[lowest(members)], members.bit_count(), ending
        while rest:
            turn = turns[lowest(rest)][depth]
            child = members & postings[depth][turn]
            rest ^= child
            open_.append((hashlib.blake2b(path + turn, digest_size=16).digest(), path, depth + 1, turn, child))


def _shard_nodes(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows in the order of conv_id and turn to the nodes of their shards."""
    ids: list[int] = []
    turns: list[list[bytes]] = []
    words: dict[bytes, int] = {}
    held = 0

    def nodes() -> Iterator[pa.RecordBatch]:
        for found in batched(trie_nodes(ids, turns), 20_000):
            path, parent, depth, last, conv, members, ends = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(path, pa.binary()), pa.array(parent, pa.binary()), pa.array(depth, pa.int64()), pa.array([words.get(t, 0) for t in last], pa.int64()),
                 pa.array(conv, pa.int64()), pa.array(members, pa.int64()), pa.array([len(e) for e in ends], pa.int64()), pa.array([",".join(map(str, e)) for e in ends], pa.string())],
                ["path", "parent", "depth", "words", "conv_id", "n_convs", "n_ends", "ends"])

    for batch in batches:
        for conv_id, turn, count in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "words"))):
            if not ids or conv_id != ids[-1]:
                if len(ids) >= size or held >= SHARD_TURNS:
                    yield from nodes()
                    ids, turns, words, held = [], [], {}, 0
                ids.append(conv_id)
                turns.append([])
            if turn is not None:
                turns[-1].append(turn)
                words[turn] = count
                held += 1
    yield from nodes()


def _merged_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in the order of path and conv_id to one row per path.

    The ids that end at a node pass through its hash shard by shard, so they never stand in memory together.
    """
    kinds = {"path": pa.binary(), "parent": pa.binary(), **dict.fromkeys(("depth", "words", "conv_id", "n_convs", "n_ends"), pa.int64()), "ends_sha256": pa.string()}
    now, ends = None, None

    def merged(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds.values())], list(kinds))

    for batch in batches:
        done = []
        for path, parent, depth, words, conv_id, members, n_ends, text in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or path != now[0]:
                if now is not None:
                    done.append((*now, ends.hexdigest()))
                now, ends = [path, parent, depth, words, conv_id, 0, 0], hashlib.sha256()
            if n_ends:
                ends.update(("," + text if now[6] else text).encode())
            now[5] += members
            now[6] += n_ends
        if done:
            yield merged(done)
    if now is not None:
        yield merged([(*now, ends.hexdigest())])


def _subtree_sums(shared: DataFrame) -> DataFrame:
    """path, n_leaves and saved_tokens summed over each node's subtree.

    In round k a node adds the sums of nodes 2^k below it, which then point
    twice as far up, so there are as many rounds as the deepest shared prefix has binary digits.
    """
    level = materialize(shared.select("path", F.col("parent").alias("up"), "n_leaves", "saved_tokens"), "prefix_sums")
    while not level.where("up is not null").isEmpty():
        below = level.where("up is not null").groupBy(F.col("up").alias("path")).agg(F.sum("n_leaves").alias("_leaves"), F.sum("saved_tokens").alias("_saved"))
        above = level.select(F.col("path").alias("up"), F.col("up").alias("_next"))
        total = lambda own, more: (F.col(own) + F.coalesce(more, F.lit(0))).alias(own)
        level = materialize(level.join(below, "path", "left").join(above, "up", "left")
                            .select("path", F.col("_next").alias("up"), total("n_leaves", "_leaves"), total("saved_tokens", "_saved")), "prefix_sums")
    return level.drop("up")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, shard: int = SHARD_CONVERSATIONS) -> DataFrame:
    """A row for each different start of conversations, from the empty one (depth 0).

    ``turns`` has conv_id, turn, role and text; other columns are not read.  Turns
    are taken in the order of ``turn``, null first, and equal ones in the order of
    a hash of role and text.  A null role or text counts as empty, and rows with a null
    conv_id are left out.  ``members`` names further conversations (conv_id), which
    count even without a turn.  ``shard`` bounds the conversations that one bitset holds.  Without any conversation there are no rows.

    Columns: conv_id (smallest member), depth, parent_conv_id (null for the
    root), n_convs (members), n_children, n_leaves (childless nodes in the
    subtree, itself included), saved_tokens (words that members need not process
    again if each shared turn of the subtree is processed once) and ends_sha256 (of the
    comma-joined ids, ascending, of members that end there).
    """
    ship_package(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 32))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    # Ranges are cut by a sample, so the hashed turns are written before they are read twice.
    hashed = materialize(rows.where("conv_id is not null"), "hashed_turns")
    node = "path binary, parent binary, depth long, words long, conv_id long, n_convs long, n_ends long"
    parts = (hashed.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
             .mapInArrow(lambda batches: _shard_nodes(batches, shard), f"{node}, ends string"))
    nodes = materialize(parts.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(_merged_nodes, f"{node}, ends_sha256 string"), "prefixes")

    # A start of one conversation alone has one leaf and saves nothing, so only shared ones are summed up.
    below = nodes.where("depth > 0").groupBy(F.col("parent").alias("path")).agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("_alone"))
    shared = materialize(nodes.where("n_convs > 1").join(below, "path", "left").select(
        "path", "parent", "conv_id", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("_alone", F.lit(1)).alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "shared_prefixes")
    sums = shared.select("path", "n_children").join(_subtree_sums(shared), "path")
    parents = shared.select(F.col("path").alias("parent"), F.col("conv_id").alias("_above"))
    parent = F.when(F.col("depth") > 0, F.coalesce("_above", "conv_id"))
    alone = {"n_children": 1 - F.col("n_ends"), "n_leaves": F.lit(1), "saved_tokens": F.lit(0)}
    return (nodes.join(sums, "path", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", parent.alias("parent_conv_id"), "n_convs",
                    *[F.coalesce(c, other).cast("long").alias(c) for c, other in alone.items()], "ends_sha256"))
