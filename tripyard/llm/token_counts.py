"""Exact token counts at every prefix of a text.

A byte-pair encoding is the one split of a text into tokens in which every two
neighbours would stay apart if encoded alone. So the last token of each prefix
is the only one that fits the last token of the prefix before it, and a prefix
costs one token more than that shorter prefix. The counts answer where to cut a
text for a token budget, or how long a part of it is, without encoding again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece.sentencepiece_model_pb2 import ModelProto

#: Spaces within the vocabulary.
SPACE = "▁"
#: Parts whose counts a task keeps, and characters in one batch of results.
_KEPT, _BATCH = 250_000, 4_000_000


class PrefixCounter(dict):
    """Token count at every prefix of a part of a text, kept by part as packed 32-bit numbers."""

    def __init__(self, model: bytes):
        super().__init__()
        bare = ModelProto.FromString(model)
        bare.normalizer_spec.add_dummy_prefix = False  # parts of a text are encoded as they are
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=bare.SerializeToString())
        vocabulary = range(self.encode.get_piece_size())
        special = lambda i: self.encode.is_control(i) or self.encode.is_unknown(i) or self.encode.is_byte(i)
        self.tokens = {self.encode.id_to_piece(i) for i in vocabulary if not special(i)}
        self.longest = max(map(len, self.tokens))
        self.fits: dict[tuple[str, str], bool] = {}
        self.older: dict[str, bytes] = {}
        # No token holds a space after another character, so a text falls apart before each run of
        # spaces. Likewise around line ends and tabs, and after words, where no token goes across.
        alone = "".join(c for c in "\n\r\t" if not any(c in token for token in self.tokens))
        word, other = r"[^\W\d_¹²³]", rf"(?:(?![{SPACE}{alone}])[\W\d_¹²³])"
        ends_words = not any(re.search(word + other, token) for token in self.tokens)
        part = f"{SPACE}*{word}+|{SPACE}*{other}+{word}*" if ends_words else f"{SPACE}*[^{SPACE}{alone}]+"
        self.parts = re.compile(f"{part}|{SPACE}+" + (f"|[{alone}]" if alone else ""))

    def _fit(self, pair: tuple[str, str]) -> bool:
        """Whether two tokens stay as they are when encoded together; the left one may be empty."""
        if len(self.fits) > 4 * _KEPT:
            self.fits.clear()
        self.fits[pair] = fits = self.encode.encode("".join(pair), out_type=str) == [token for token in pair if token]
        return fits

    def _count(self, part: str) -> bytes:
        tokens, fits, longest = self.tokens, self.fits, self.longest
        counts, last = [0], [""]
        for end in range(1, len(part) + 1):
            for start in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                token = part[start:end]
                if token in tokens:
                    fit = fits.get(pair := (last[start], token))
                    if self._fit(pair) if fit is None else fit:
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
            else:  # a character outside the vocabulary costs one token per byte
                counts.append(counts[-1] + len(part[end - 1].encode()))
                last.append("")
        return array("i", counts[1:]).tobytes()

    def __missing__(self, part: str) -> bytes:
        found = self.older.get(part) or self._count(part)
        if len(self) >= _KEPT:
            self.older = dict(self)
            self.clear()
        if len(part) < 64:
            self[part] = found
        return found

    def counts(self, text: str | None) -> np.ndarray:
        """Token count of the first 1, 2, ... characters of ``text``."""
        if not text:
            return np.zeros(0, np.int32)
        parts = self.parts.findall(SPACE + text.replace(" ", SPACE))
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        counts = np.frombuffer(b"".join(map(self.__getitem__, parts)), np.int32)
        ends = np.cumsum(lengths)
        totals = np.cumsum(counts[ends - 1])
        return (counts + np.repeat(totals - counts[ends - 1], lengths))[1:].astype(np.int32)


@lru_cache(1)
def _counter(model: bytes) -> PrefixCounter:
    """One counter per Python process, so that later tasks find its counts."""
    return PrefixCounter(model)


def with_prefix_token_counts(docs: DataFrame, model_path: str, text: str = "text", out: str = "prefix_tokens") -> DataFrame:
    """Add an array whose n-th element is the token count of the text's first n characters.

    ``model_path`` is a SentencePiece byte-pair model without text
    normalisation, read by the calling process and sent along with the tasks.
    Counts leave out begin and end tokens. Null and empty texts get an empty
    array. A column named ``out`` is replaced; all rows are kept.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    kept = docs.drop(out)
    place = kept.columns.index(text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)

        def results(batch: pa.RecordBatch, arrays: list[np.ndarray]) -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays)))
            return pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, out])

        for batch in batches:
            begin, size, arrays = 0, 0, []
            for i, value in enumerate(batch.column(place)):
                arrays.append(counter.counts(value.as_py()))
                size += len(arrays[-1])
                if size > _BATCH:
                    yield results(batch.slice(begin, len(arrays)), arrays)
                    begin, size, arrays = i + 1, 0, []
            if arrays:
                yield results(batch.slice(begin), arrays)

    return kept.mapInArrow(count, T.StructType([*kept.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType()))]))


def token_count(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0)).cast("long")


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix that takes at most ``budget`` tokens."""
    fitting = F.transform(prefix_tokens, lambda count, i: F.when(count <= budget, i + 1))
    return F.coalesce(F.array_max(fitting), F.lit(0))
