"""Finds and removes passages that occur earlier in a corpus.

A window is a fixed number of consecutive words. To find equal windows without
sending all of them through a shuffle, texts are recompressed: in each round,
runs of one symbol and then pairs of neighbours get a symbol of their own. A
symbol's name is a hash of what it stands for, so equal passages get equal
symbols in every document, except near their ends, where a symbol also depends
on words outside. Each symbol therefore carries its context: the words that
decide that it is there.

A window's anchor is, among the symbols of the highest level with their whole
context inside it, the one with the smallest name. Equal windows have equal
anchors, and neighbouring windows mostly share theirs; such a stretch of windows
is the unit that gets shuffled. Stretches that are equal as a whole are settled
by sorting. Only where one anchor occurs in different stretches, which is where a
repeat begins or ends, are windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.common import discard, stored

WINDOW_WORDS = 20
#: Rounds of recompression. After two, a context still fits into 20 words unless there are long runs.
ROUNDS = 2
#: Words handled at once, and the length at which a longer text is cut into overlapping pieces.
PIECE_WORDS = 100_000


def _named(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """A 64-bit name for each pair."""
    mixed = (first ^ (first >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(second).astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


class Pieces:
    """Hashed words of several texts, one after another, and names for any stretch of them."""

    def __init__(self, pieces: list[list[bytes]], longest: int):
        self.lengths = np.array([len(piece) for piece in pieces])
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        words = np.fromiter((xxhash.xxh64_intdigest(word) for piece in pieces for word in piece), np.uint64, int(self.lengths.sum()))
        self.doubled = [words]  # names of 1, 2, 4, ... words from each place on
        while (step := 1 << len(self.doubled) - 1) * 2 <= longest:
            last = self.doubled[-1]
            self.doubled.append(np.concatenate([_named(last[:-step], last[step:]), last[-step:]]))

    def names(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """One name for each stretch of words; equal stretches have equal names."""
        out = np.zeros(len(start), np.uint64)
        for k, table in enumerate(self.doubled):
            here = (length >> k) == 1
            begin, size = start[here], length[here]
            out[here] = _named(_named(table[begin], table[begin + size - (1 << k)]), size)
        return out


class _Level:
    """Symbols in order: their names, the text each is in, and their context from ``low`` to before ``high``."""

    def __init__(self, name: np.ndarray, piece: np.ndarray, low: np.ndarray, high: np.ndarray, pieces: Pieces):
        self.name, self.piece, self.low, self.high, self.pieces = name, piece, low, high, pieces

    def _joined(self, joins: np.ndarray, looks_left: np.ndarray, looks_right: np.ndarray, runs: bool) -> _Level:
        """Puts each symbol for which ``joins`` holds together with the one before it.

        What looks left or right depends on that neighbour, so its context grows by the
        neighbour's. Beyond an end of a text it grows out of the text, so that no window holds it.
        """
        first = np.flatnonzero(~joins)
        last = np.append(first[1:], len(joins)) - 1
        before, after = np.maximum(first - 1, 0), np.minimum(last + 1, len(joins) - 1)
        piece = self.piece[first]
        left = np.where((first > 0) & (self.piece[before] == piece), self.low[before], self.pieces.starts[piece] - 1)
        right = np.where((last + 1 < len(joins)) & (self.piece[after] == piece), self.high[after], self.pieces.ends[piece] + 1)
        together = _named(self.name[first], last - first + 1 if runs else self.name[last])
        return _Level(np.where(last > first, together, self.name[first]), piece,
                      np.where(looks_left[first], left, self.low[first]), np.where(looks_right[last], right, self.high[last]), self.pieces)

    def recompressed(self) -> _Level:
        """Names runs of equal symbols, then pairs whose first name is of one kind and whose second is of the other."""
        same = np.append(False, (self.name[1:] == self.name[:-1]) & (self.piece[1:] == self.piece[:-1]))
        always = np.ones(len(same), bool)
        runs = self._joined(same, always, always, runs=True)
        leads = (_named(runs.name, 0) & np.uint64(1)).astype(bool)
        pairs = np.append(False, leads[:-1] & ~leads[1:] & (runs.piece[1:] == runs.piece[:-1]))
        return runs._joined(pairs, ~leads, leads, runs=False)

    def anchors(self, begin: np.ndarray, words: int) -> np.ndarray:
        """For each window of ``words`` from ``begin`` on, the symbol inside with the smallest name, the leftmost if tied; else -1."""
        n = len(self.pieces.doubled[0])
        from_ = np.cumsum(np.bincount(self.low + 1, minlength=n + 2))[begin]
        count = np.cumsum(np.bincount(self.high, minlength=n + 2))[begin + words] - from_
        found = np.full(len(begin), -1)
        least, step = np.arange(len(self.name)), 1
        while (count >= step).any():
            here = (count >= step) & (count < 2 * step)
            a, b = least[from_[here]], least[from_[here] + count[here] - step]
            found[here] = np.where(self.name[a] <= self.name[b], a, b)
            a, b = least[:-step], least[step:]
            least, step = np.concatenate([np.where(self.name[a] <= self.name[b], a, b), least[-step:]]), 2 * step
        return found


def stretches(texts: list[list[bytes]], words: int = WINDOW_WORDS, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share an anchor: text, first window, windows, name of the anchor and of all words."""
    pieces = Pieces(texts, 2 * words)
    n = len(pieces.doubled[0])
    piece = np.repeat(np.arange(len(texts)), pieces.lengths)
    begin = np.flatnonzero(np.arange(n) + words <= pieces.ends[piece])
    levels = [_Level(pieces.doubled[0], piece, np.arange(n), np.arange(n) + 1, pieces)]
    for _ in range(rounds):
        levels.append(levels[-1].recompressed())
    symbol, key = np.full(len(begin), -1), np.zeros(len(begin), np.uint64)
    for height, level in reversed(list(enumerate(levels))):
        open_ = np.flatnonzero(symbol < 0)
        if not len(open_):
            break
        found = level.anchors(begin[open_], words)
        open_, found = open_[found >= 0], found[found >= 0]
        symbol[open_] = found * len(levels) + height
        key[open_] = _named(pieces.names(level.low[found], level.high[found] - level.low[found]), level.name[found])
    starts = np.flatnonzero(np.append(True, (symbol[1:] != symbol[:-1]) | (piece[begin[1:]] != piece[begin[:-1]]))[:len(begin)])
    count = np.diff(np.append(starts, len(begin)))
    at = begin[starts]
    return piece[at], at - pieces.starts[piece[at]], count, key[starts], pieces.names(at, count + words - 1)


def _signed(names: np.ndarray) -> pa.Array:
    return pa.array(names.view(np.int64))


def _text_words(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    for text in batch.column("text").cast(pa.binary()):
        yield (text.as_py() or b"").split()


def _all_stretches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, offsets, texts, size = [], [], [], 0

        def found() -> pa.RecordBatch:
            text, at, count, key, name = stretches(texts, words)
            ids = batch.select(["doc_id", "copy"]).take(pa.array(np.array(rows)[text]))
            return pa.RecordBatch.from_arrays([_signed(key), _signed(name), *ids.columns, pa.array(np.array(offsets)[text] + at), pa.array(count)],
                                              ["key", "name", "doc_id", "copy", "at", "windows"])

        for row, text in enumerate(_text_words(batch)):
            for at in range(0, len(text) - words + 1, PIECE_WORDS):
                rows.append(row)
                offsets.append(at)
                texts.append(text[at:at + PIECE_WORDS + words - 1])
                size += len(texts[-1])
                if size >= PIECE_WORDS:
                    yield found()
                    rows, offsets, texts, size = [], [], [], 0
        if texts:
            yield found()


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted stretches that are repeats, and those whose windows must be compared, as ``open``.

    A stretch after an equal one is a repeat. The first of its kind is left out where its
    anchor occurs in no other kind. The first and last kind here may go on in another task,
    so their first stretches stay open.
    """
    held, held_open = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        key, name = table["key"].to_numpy(), table["name"].to_numpy()
        first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (name[1:] != name[:-1])))
        contested = np.zeros(len(first), bool)
        contested[0] = held_open
        near = key[first[1:]] == key[first[:-1]]
        contested[1:] |= near
        contested[:-1] |= near
        again = np.ones(len(key), bool)
        again[first] = False
        kept = again.copy()
        kept[first[:-1][contested[:-1]]] = True
        out = table.append_column("open", pa.array(~again)).filter(pa.array(kept))
        yield from out.combine_chunks().to_batches()
        held, held_open = table.slice(first[-1], 1).to_batches()[0], bool(contested[-1])
    if held is not None:
        yield held.append_column("open", pa.array([True]))


def _open_windows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Every window of the open stretches by name."""
    for batch in batches:
        rows, at, keys, texts, size = [], [], [], [], 0

        def found() -> pa.RecordBatch:
            pieces = Pieces(texts, words)
            count = pieces.lengths - words + 1
            piece = np.repeat(np.arange(len(texts)), count)
            within = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
            name = pieces.names(pieces.starts[piece] + within, np.full(len(piece), words))
            ids = batch.select(["doc_id", "copy"]).take(pa.array(np.array(rows)[piece]))
            return pa.RecordBatch.from_arrays([pa.array(np.array(keys)[piece]), _signed(name), *ids.columns, pa.array(np.array(at)[piece] + within)],
                                              ["key", "name", "doc_id", "copy", "at"])

        for row, (text, open_) in enumerate(zip(_text_words(batch), batch.column("open"))):
            for stretch in open_.as_py():
                rows.append(row)
                at.append(stretch["at"])
                keys.append(stretch["key"])
                texts.append(text[stretch["at"]:stretch["at"] + stretch["windows"] + words - 1])
                size += len(texts[-1])
                if size >= PIECE_WORDS:
                    yield found()
                    rows, at, keys, texts, size = [], [], [], [], 0
        if texts:
            yield found()


def _kept(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Texts without the words that repeated windows cover."""
    for batch in batches:
        counts, removed, texts = [], [], []
        for text, marks in zip(_text_words(batch), batch.column("marks")):
            counts.append(len(text))
            if marks.is_valid:
                repeated = np.zeros(len(text) + 1, np.int64)
                marks = marks.as_py()
                for mark in marks:
                    if mark["windows"]:
                        repeated[mark["at"]:mark["at"] + mark["windows"]] = 1
                repeated[[mark["at"] for mark in marks if not mark["windows"]]] = 0
                so_far = np.cumsum(repeated)
                so_far[words:] -= so_far[:-words].copy()
                text = [text[i] for i in np.flatnonzero(so_far[:-1] == 0)]
            removed.append(counts[-1] - len(text))
            texts.append(b" ".join(text))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and the ``text`` that is left, its words joined by one space.

    A word goes if it lies in a window of ``words`` words that also starts earlier,
    in a document with a smaller id or further up in its own. Words are what ASCII
    white space separates. Null texts count as empty; shorter texts than a window
    keep all words. A null id comes before all others. Rows that repeat an id and a
    text count as one document and all get its result; different texts under one id
    are taken in order of their hash.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    spark = docs.sparkSession
    repeated_ids = docs.groupBy("doc_id").count().where("count > 1").limit(1).count()
    # A constant takes next to no room where ids are unique.
    docs = docs.withColumn("copy", F.xxhash64("text") if repeated_ids else F.lit(0).cast("long"))
    kind = dict(docs.dtypes)["doc_id"]
    place = f"doc_id {kind}, copy long, at long"
    order = ["key", "name", "doc_id", "copy", "at"]

    found = stored(docs.mapInArrow(lambda batches: _all_stretches(batches, words), f"key long, name long, {place}, windows long"), "stretches")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ranges also split what very many documents share.
    settled = stored(found.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
                     .mapInArrow(_settled, f"key long, name long, {place}, windows long, open boolean"), "settled-stretches")
    discard(found)

    def beside(lists: DataFrame, how: str) -> DataFrame:
        lists = lists.withColumnsRenamed({"doc_id": "_id", "copy": "_copy"})
        return docs.join(lists, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")), how).drop("_id", "_copy")

    compared = settled.where("open").groupBy("doc_id", "copy").agg(F.collect_list(F.struct("at", "windows", "key")).alias("open"))
    windows = beside(compared, "inner").mapInArrow(lambda batches: _open_windows(batches, words), f"key long, name long, {place}")
    earliest = windows.groupBy("key", "name").agg(F.min(F.struct("doc_id", "copy", "at")).alias("first")).select("first.*")
    # Marks without windows take a place back out: there a window occurs for the first time.
    marks = (settled.select("doc_id", "copy", "at", "windows").union(earliest.withColumn("windows", F.lit(0).cast("long")))
             .groupBy("doc_id", "copy").agg(F.collect_list(F.struct("at", "windows")).alias("marks")))
    return beside(marks, "left").mapInArrow(lambda batches: _kept(batches, words), f"doc_id {kind}, n_words long, n_removed long, text string")
