"""Token files: ids in fixed-size blocks, transposed into byte planes and compressed.

A file holds the token ids of consecutive documents. Every block of ids is split into four
planes (all lowest bytes, then all second bytes, and so on), and each plane is compressed
with Zstandard: the high planes of small vocabularies almost vanish. An index at the end
lists every block's position and every document's id, start and length, so a reader fetches
only the blocks it needs.

Layout: blocks, index, ``<index position: u64><index length: u64>`` and ``MAGIC``; a line
feed follows each of these parts. Spark's own file writer commits the files, so a retried
or speculative task never leaves half a file, on any file system Spark can write.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cosecha.session import materialize, ship_package

BLOCK = 1 << 16  # ids in a block
MAGIC = b"IDPLANE1"
MARKS = [b".", b",", b";", b":", b"!", b"?"]
REMEMBERED_WORDS = 800_000  # distinct words a Python worker remembers before it starts afresh


def pack_block(ids: np.ndarray) -> bytes:
    """The four byte planes of up to ``BLOCK`` ids, each compressed behind its length."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    packed = [zstandard.compress(p.tobytes(), 3) for p in planes]
    return b"".join(struct.pack("<I", len(p)) + p for p in packed)


def unpack_block(data: bytes) -> np.ndarray:
    planes, at = [], 0
    for _ in range(4):
        size, = struct.unpack_from("<I", data, at)
        planes.append(np.frombuffer(zstandard.decompress(data[at + 4:at + 4 + size]), np.uint8))
        at += 4 + size
    return np.ascontiguousarray(np.stack(planes, 1)).view("<u4")[:, 0]


def file_parts(documents: Iterator[tuple[int | None, bytes]]) -> Iterator[bytes]:
    """The parts of one file for ``(doc_id, ids as little-endian u32)`` in order."""
    waiting, blocks, docs, at, start = bytearray(), [], [], 0, 0
    for doc_id, ids in documents:
        docs.append((doc_id, start, len(ids) // 4))
        start += len(ids) // 4
        waiting += ids
        used = 0
        while len(waiting) - used >= 4 * BLOCK:
            part = pack_block(np.frombuffer(bytes(waiting[used:used + 4 * BLOCK]), "<u4"))
            used += 4 * BLOCK
            blocks.append((at, len(part)))
            at += len(part) + 1
            yield part
        del waiting[:used]
    if not docs:
        return
    if waiting:
        part = pack_block(np.frombuffer(bytes(waiting), "<u4"))
        blocks.append((at, len(part)))
        at += len(part) + 1
        yield part
    index = zstandard.compress(json.dumps({"blocks": blocks, "docs": docs}).encode(), 3)
    yield index
    yield struct.pack("<QQ", at, len(index)) + MAGIC


def read_file(data: bytes) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document's id, start and token ids, unpacking one block at a time."""
    end = len(data) - 1 - len(MAGIC)
    if data[end:-1] != MAGIC:
        raise ValueError("not a token file, or cut short")
    at, size = struct.unpack_from("<QQ", data, end - 16)
    index = json.loads(zstandard.decompress(data[at:at + size]))
    blocks, held, left = iter(index["blocks"]), [np.zeros(0, np.uint32)], 0
    for doc_id, start, count in index["docs"]:
        while left < count:
            where, size = next(blocks)
            held.append(unpack_block(data[where:where + size]))
            left += len(held[-1])
        joined = np.concatenate(held) if len(held) > 1 else held[0]
        yield doc_id, start, joined[:count]
        held, left = [joined[count:]], left - count


class WordTokens:
    """Token ids of white-space separated words, as bytes of little-endian u32.

    The tokenizer drops white space and never joins across it, so a text's ids are those of
    its words in order, and each distinct word is encoded once. A run of ASCII letters is
    one piece for the tokenizer's model, with or without a sentence mark behind it; other
    words go through the whole tokenizer.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[bytes, bytes] = {}
        self.marks = dict(zip(MARKS, self._encoded(MARKS)))

    def encode(self, text: bytes) -> bytes:
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        words = text.split()
        others = []
        for word in set(words).difference(self.known):
            letters = word[:-1] if word[-1:] in self.marks else word
            if letters.isalpha():
                self.known[word] = self._letters(letters) + self.marks.get(word[len(letters):], b"")
            else:
                others.append(word)
        self.known.update(zip(others, self._encoded(others)))
        return b"".join(map(self.known.__getitem__, words))

    def _letters(self, word: bytes) -> bytes:
        if (ids := self.known.get(word)) is None:
            pieces = self.tokenizer.model.tokenize(word.decode().lower())
            ids = self.known[word] = struct.pack(f"<{len(pieces)}I", *(p.id for p in pieces))
        return ids

    def _encoded(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        return [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in found]


@lru_cache(maxsize=1)
def worker_tokens(tokenizer_file: str) -> WordTokens:
    """The words that this Python worker has encoded so far, in any task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(tokenizer_file)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenize every whole text and write token files under ``path`` in ``doc_id`` order.

    Null texts count as empty; ``end_id`` follows every document. Files are in the order of
    their names, and repeated ids stay side by side. The tokenizer file must be on every
    executor. Its tokenizer must drop white space, lower-case its text and keep runs of letters
    apart from digits and marks (see ``WordTokens``).
    """
    ship_package(docs.sparkSession)
    end = struct.pack("<I", end_id)

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = worker_tokens(tokenizer_file)
        documents = ((None if pd.isna(i) else int(i), tokens.encode(t or b"") + end)
                     for batch in batches for i, t in zip(batch["doc_id"], batch["text"]))
        for part in file_parts(documents):
            yield pd.DataFrame({"part": [part]})

    (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(parts, "part binary").select(F.col("part").cast("string"))
     .write.option("lineSep", "\n").text(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` of the ids as little-endian unsigned 32-bit integers."""
    ship_package(spark)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"]):
                rows = [(name, i, s, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for i, s, ids in read_file(data)]
                yield pd.DataFrame(rows, columns=["file", "doc_id", "place", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path)
    found = files.select("path", "content").mapInPandas(
        documents, "file string, doc_id long, place long, n_tokens long, ids_crc32 long")
    found = materialize(found, spark, "token-index")
    in_order = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    before = (found.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
              .select("file", F.coalesce(F.sum("ids").over(in_order), F.lit(0)).alias("before")))
    return found.join(before, "file").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
