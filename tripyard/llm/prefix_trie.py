"""The trie of conversations that begin alike, with totals of every subtree.

A node stands for one opening: the first turns that one or more conversations
share. A model that reads shared openings once saves their words for every
conversation after the first.

Subtree totals go from the leaves to the root. The trie is divided into shards,
whole subtrees of limited size. Within a shard, nodes are sorted from the deepest
level up, and each sends its totals to its parent through a priority queue, which
hands them over when the parent's turn comes. The nodes above the shards follow in
the same way, starting from the totals of the shards' tops.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from heapq import heappop, heappush
from tempfile import TemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.common import matched, stored

#: The node of the empty opening.
ROOT = "0" * 32
#: Totals that a queue holds in memory.
ROOM = 200_000
#: Ids joined to one piece of text before a digest is taken.
IDS = 10_000

_TOTALS = ("n_children", "n_leaves", "saved_words")


class TotalsQueue:
    """Totals on their way to an address, handed over in order of address.

    When memory is full they wait in sorted runs, in unnamed files that are gone
    with the task, as with Spark's own sorting.
    """

    def __init__(self, room: int = ROOM):
        self.room, self.here, self.runs = room, [], []

    def _next_of(self, run) -> None:
        try:
            heappush(self.runs, (pickle.load(run), id(run), run))
        except EOFError:
            run.close()

    def send(self, address: tuple, totals: tuple) -> None:
        heappush(self.here, (address, totals))
        if len(self.here) > self.room:
            run = TemporaryFile()
            for item in sorted(self.here):
                pickle.dump(item, run)
            run.seek(0)
            self.here = []
            self._next_of(run)

    def receive(self, address: tuple) -> Iterator[tuple]:
        """All totals sent to ``address``; asked for in ascending order."""
        while self.here and self.here[0][0] == address:
            yield heappop(self.here)[1]
        while self.runs and self.runs[0][0][0] == address:
            (_, totals), _, run = heappop(self.runs)
            self._next_of(run)
            yield totals


def _passed_up(frames: Iterator[pd.DataFrame], room: int = ROOM) -> Iterator[pd.DataFrame]:
    """Adds to each node's totals those of its descendants in the same shard; nodes come by shard, deepest first, then node."""
    queue = TotalsQueue(room)
    for frame in frames:
        done = []
        for shard, depth, node, parent, *totals in zip(*(frame[c] for c in ("shard", "depth", "node", "parent", *_TOTALS))):
            children, leaves, saved = totals
            for more_leaves, more_saved in queue.receive((shard, -depth, node)):
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves or 1
            done.append((children, leaves, saved))
            if node not in (shard, ROOT):
                queue.send((shard, 1 - depth, parent), (leaves, saved))
        yield frame.assign(**dict(zip(_TOTALS, zip(*done)))) if done else frame


def openings(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn: ``conversation``, ``depth``, the ``node`` of all turns so far and its ``parent``, the turn's ``words``, and ``turns`` of the conversation.

    Turns are taken in order of ``turn``, null first, then role and text. Null roles and
    texts count as empty; turns that belong to no conversation are left out.
    """
    named = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), *[
        F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))]).where("conversation IS NOT NULL")
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    numbered = named.withColumn("depth", F.row_number().over(order).cast("long"))
    # Each turn's hash covers its place, so openings are equal if the hashes so far cancel out.
    so_far = Window.partitionBy("conversation").orderBy("depth")
    half = lambda seed: F.lpad(F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "depth", "role", "text")).over(so_far)), 16, "0")
    noded = numbered.withColumn("node", F.concat(half(1), half(2)))
    return noded.select("conversation", "depth", "node", F.lag("node", 1, ROOT).over(so_far).alias("parent"),
                        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
                        F.count("*").over(Window.partitionBy("conversation")).alias("turns"))


def _digests(ends: DataFrame, partitions: int) -> DataFrame:
    """SHA-256 per ``node`` of its conversations' ids in order, comma-joined.

    Ids are put together in pieces by many tasks, so that the one that takes a digest reads few rows.
    """
    def joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            piece = frame.groupby("node", sort=False).cumcount() // IDS
            yield frame.groupby(["node", piece], sort=False)["conversation"].agg(first="first", ids=lambda ids: ",".join(map(str, ids))).reset_index("node")

    def digested(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for frame in frames:
            done = []
            for node, ids in zip(frame["node"], frame["ids"]):
                if node == current:
                    digest.update(b",")
                else:
                    if current is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if current is not None:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=["node", "ends_sha256"])

    kind = dict(ends.dtypes)["conversation"]
    pieces = (ends.repartitionByRange(partitions, "node", "conversation").sortWithinPartitions("node", "conversation")
              .mapInPandas(joined, f"node string, first {kind}, ids string"))
    return (pieces.repartition(partitions, "node").sortWithinPartitions("node", "first").select("node", "ids")
            .mapInPandas(digested, "node string, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                conversations: DataFrame | None = None) -> DataFrame:
    """One row per opening that occurs, the empty one included.

    Columns: ``node`` and ``parent`` name openings; ``depth`` in turns; ``conversation`` and
    ``parent_conversation``, the smallest that begin so; ``n_conversations`` that do;
    ``n_children``; ``n_leaves``, longest openings from here on; ``saved_words``, over the
    subtree, the words of each opening's last turn times the conversations after the
    first; ``ends_sha256``, a digest of the ids of conversations that end here. See
    ``openings`` for order and nulls. ``conversations`` lists ids in its column of that
    name and adds conversations without turns, which begin and end with the empty
    opening. Without any conversation the result is empty.
    """
    spark = turns.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(openings(turns, conversation, turn, role, text), "openings")
    ids = rows.where("depth = 1").select("conversation")
    if conversations is not None:
        ids = ids.union(conversations.select(conversation).where(F.col(conversation).isNotNull())).distinct()
    root = ids.agg(F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"),
                   F.min("conversation").alias("conversation"), F.count("*").alias("n_conversations"), F.lit(0).cast("long").alias("words"))
    n_rows = rows.count()
    nodes = stored(rows.groupBy("node", "parent", "depth").agg(
        F.min("conversation").alias("conversation"), F.count("*").alias("n_conversations"), F.max("words").alias("words"),
        F.sum(F.col("turns") - F.col("depth")).alias("below")).unionByName(
            root.where("n_conversations > 0").withColumn("below", F.lit(n_rows).cast("long"))), "nodes")
    nodes = nodes.select("*", *[F.lit(0).cast("long").alias(c) for c in _TOTALS[:2]],
                         ((F.col("n_conversations") - 1) * F.col("words")).alias("saved_words"))
    # No subtree has more nodes than its conversations have turns left.
    above = (F.col("below") > n_rows / (4 * partitions)) | (F.col("depth") == 0)
    cuts = matched(rows.select("conversation", "node"), nodes.where(above & (F.col("depth") > 0)).select("node", "depth", "n_conversations"),
                   "node", "n_conversations").groupBy("conversation").agg(F.max("depth").alias("cut"))
    shards = (rows.join(cuts, "conversation", "left").where(F.col("depth") == F.coalesce("cut", F.lit(0)) + 1)
              .select("conversation", F.col("node").alias("shard")))

    def totals(sharded: DataFrame, into: int) -> DataFrame:
        sharded = sharded.select("shard", "depth", "node", "parent", "conversation", "n_conversations", *_TOTALS)
        return (sharded.repartition(into, "shard").sortWithinPartitions("shard", F.desc("depth"), "node")
                .mapInPandas(_passed_up, sharded.schema))

    lower = stored(totals(nodes.where(~above).join(shards, "conversation"), partitions), "lower-totals")
    tops = lower.where("node = shard").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("tops"), *[F.sum(c).alias(f"sum_{c}") for c in _TOTALS[1:]])
    joined = nodes.where(above).join(tops, "node", "left").withColumns(
        {c: F.col(c) + F.coalesce(more, F.lit(0)) for c, more in zip(_TOTALS, ("tops", "sum_n_leaves", "sum_saved_words"))})
    summed = stored(lower.union(totals(joined.withColumn("shard", F.lit("")), 1)), "trie")

    parents = summed.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conversation").alias("parent_conversation"),
                                                    F.col("n_children").alias("_children"))
    kind = dict(ids.dtypes)["conversation"]
    placed = matched(summed.where("depth > 0"), parents, "parent", "_children").drop("_children").unionByName(
        summed.where("depth = 0").withColumn("parent_conversation", F.lit(None).cast(kind)))
    ends = rows.where("depth = turns").select("node", "conversation")
    ends = ends.union(ids.join(ends, "conversation", "left_anti").select(F.lit(ROOT), "conversation"))
    return placed.join(_digests(ends, partitions), "node", "left").select(
        "node", "parent", "depth", "conversation", "parent_conversation", "n_conversations", *_TOTALS,
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
