"""Interleaves documents of several sources by target shares, with Pfair scheduling.

Each source's documents come in blocks. By its share, every block has a release
time and a deadline, and the released block with the earliest deadline goes
next. At any point of the order, each source is then less than one block away
from its share.

The order of blocks repeats after as many blocks as the shares add up to, so it
is worked out once for that period and looked up for every block. When a source
has no documents left, a new phase begins in which the others go on with the
same shares among themselves. All documents are placed, none twice.
"""

from __future__ import annotations

import heapq
import json
import math
from collections.abc import Iterator, Mapping
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.common import brought_back, set_aside, stored
from tripyard.session import new_work_dir
from tripyard.sources.files import write_text

BLOCK = 16
#: What the default shares add up to, about.
PARTS = 1_000


def pfair_period(shares: Mapping[str, int], blocks: Mapping[str, int] | None = None) -> dict[str, list[int]]:
    """Places of each source's blocks in one period, as many as its share.

    With ``blocks``, it ends as soon as one source has placed that many.
    """
    period = sum(shares.values())
    windows = sorted((j * period // share, -(-(j + 1) * period // share), source)
                     for source, share in shares.items() for j in range(share))
    places, released, at = {source: [] for source in shares}, [], 0
    for place in range(period):
        while at < len(windows) and windows[at][0] <= place:
            heapq.heappush(released, windows[at][1:])
            at += 1
        source = heapq.heappop(released)[1]
        places[source].append(place)
        if blocks and len(places[source]) == blocks[source]:
            break
    return places


def schedule(blocks: Mapping[str, int], shares: Mapping[str, int]) -> Iterator[dict]:
    """Phase by phase, which blocks of a source are placed, from where, and where in a period.

    A source that places nothing in a phase has no entry for it.
    """
    left, begin = {source: n for source, n in blocks.items() if n}, 0
    while left:
        period = sum(shares[source] for source in left)
        places = pfair_period({source: shares[source] for source in left}, left)
        length = max(own[-1] for own in places.values() if own) + 1
        if all(len(own) < left[source] for source, own in places.items()):  # none runs out in one period
            length = 1 + min((n - 1) // shares[source] * period + places[source][(n - 1) % shares[source]] for source, n in left.items())
        for source, own in places.items():
            if n := length // period * len(own) + sum(p < length % period for p in own):
                done = blocks[source] - left[source]
                yield {"source": source, "first": done, "end": done + n, "begin": begin, "period": period, "places": own}
                left[source] -= n
        left, begin = {source: n for source, n in left.items() if n}, begin + length


def default_shares(documents: Mapping[str, int]) -> dict[str, int]:
    """Shares in proportion to the square root of each source's size, which lifts small sources."""
    roots = {source: math.sqrt(n) for source, n in documents.items()}
    return {source: max(1, round(PARTS * root / sum(roots.values()))) for source, root in roots.items()}


def mixed(docs: DataFrame, shares: Mapping[str, int] | None = None, doc_id: str = "doc_id", source: str = "source",
          block: int = BLOCK, out: str = "position") -> DataFrame:
    """Add column ``out``, by which the documents, put in order, follow the target shares.

    ``shares`` holds whole numbers above zero, such as per cents; sources it
    leaves out get 1. Without it, ``default_shares`` are used. A null source is
    one of its own. Within a source, documents go by a hash of their id. The
    numbers have gaps where a source's last block isn't full. A column already
    named ``out`` is replaced.

    One row per source reaches the driver, which works out the schedule and
    writes it as a table, phase by phase. With n sources that takes time, and
    at worst room in the table, in proportion to n * n.
    """
    spark = docs.sparkSession
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A source is numbered in buckets, so that a large one is spread over many tasks;
    # rows without an id are told apart by all they hold.
    own_id, own_source = F.col(f"_row.`{doc_id}`"), F.col(f"_row.`{source}`").cast("string")
    named = set_aside(docs).withColumn("_source", F.coalesce(own_source, F.lit("\0"))).withColumn(
        "_order", F.xxhash64(own_id, F.when(own_id.isNull(), F.to_json("_row")))).withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    sizes = stored(named.groupBy("_source", "_bucket").agg(F.count("*").alias("n")), "bucket-sizes")
    documents = {r["_source"]: r["n"] for r in sizes.groupBy("_source").agg(F.sum("n").alias("n")).collect()}
    if not documents:
        return docs.drop(out).withColumn(out, F.lit(None).cast("long"))
    target = default_shares(documents) if shares is None else {
        s: shares.get(None if s == "\0" else s, 1) for s in documents}

    path = new_work_dir(spark, "schedule")
    for part, phases in enumerate(batched(schedule({s: -(-n // block) for s, n in documents.items()}, target), 50_000)):
        write_text(spark, f"{path}/{part:05}.json", "\n".join(map(json.dumps, phases)))
    plan = spark.read.schema("source string, first long, end long, begin long, period long, places array<long>").json(path)

    # Each bucket gets the phases that its own documents fall into.
    before = F.sum("n").over(Window.partitionBy("_source").orderBy("_bucket")) - F.col("n")
    starts = sizes.withColumn("_before", before)
    in_phase = ((F.col("_source") == F.col("source")) & (F.col("first") * block < F.col("_before") + F.col("n"))
                & (F.col("end") * block > F.col("_before")))
    phases = starts.join(plan, in_phase).groupBy("_source", "_bucket", "_before").agg(
        F.collect_list(F.struct("first", "end", "begin", "period", "places")).alias("_phases"))

    own = Window.partitionBy("_source", "_bucket").orderBy("_order", own_id)
    placed = named.withColumn("_n", F.row_number().over(own) - 1).join(phases, ["_source", "_bucket"])
    placed = placed.withColumn("_n", F.col("_n") + F.col("_before")).withColumn("_block", F.floor(F.col("_n") / block))
    placed = placed.withColumn("_phase", F.get(F.filter("_phases", lambda p: (p["first"] <= F.col("_block")) & (F.col("_block") < p["end"])), F.lit(0)))
    phase, k = F.col("_phase"), F.col("_block") - F.col("_phase.first")
    share = F.size(phase["places"])
    place = phase["begin"] + F.floor(k / share) * phase["period"] + F.get(phase["places"], (k % share).cast("int"))
    return brought_back(placed, docs.columns, out, place * block + F.col("_n") % block)
