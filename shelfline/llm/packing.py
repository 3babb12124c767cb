"""Packs documents into training sequences of similar neighbours.

Every document becomes a hashed token vector, projected to three dimensions and
given its place on a Hilbert curve. Documents are laid end to end along the
curve and cut into sequences of equal length, so a sequence holds documents
that resemble each other and only the very last one needs padding.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.tables import held, release, tidy
from shelfline.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_ID = 1
DIMENSIONS, BITS = 3, 10
BUCKETS = 1024
#: Words remembered by a worker before it starts anew; a bound on memory only.
MEMORY_WORDS = 400_000


class WordIds(dict):
    """Lower-case word -> bytes of its token ids, for a tokenizer that drops
    white space and never joins characters across it."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(".,;:!?$%&*#|")  # these share tokens with other signs, never with a letter or digit
        if stem and stem != word and stem[-1].isalnum():
            return self[stem] + self[word[len(stem):]]
        ids = array(self.type.char, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) < 50:
            if len(self) >= MEMORY_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        # str.split() also splits at these separators, and a final capital sigma has its own lower case
        if any(c in text for c in "\x1c\x1d\x1e\x1fΣ"):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.type).tobytes()
        return b"".join(map(self.__getitem__, text.lower().split()))


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of integer points (rows) on the Hilbert curve through their grid."""
    x = [points[:, k].astype(np.int64) for k in range(points.shape[1])]
    bit = 1 << bits - 1
    while bit > 1:  # undo the turns and mirrors of each level
        low = bit - 1
        for k in range(len(x)):
            on = (x[k] & bit) > 0
            swap = np.where(on, 0, (x[0] ^ x[k]) & low)
            x[0] = np.where(on, x[0] ^ low, x[0] ^ swap)
            if k:
                x[k] ^= swap
        bit >>= 1
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn, bit = np.zeros_like(x[0]), 1 << bits - 1
    while bit > 1:
        turn ^= np.where((x[-1] & bit) > 0, bit - 1, 0)
        bit >>= 1
    key = np.zeros_like(x[0])
    for b in reversed(range(bits)):
        for v in x:
            key = key << 1 | ((v ^ turn) >> b & 1)
    return key


def curve_key(documents: list[np.ndarray]) -> np.ndarray:
    """Hilbert key of each document's hashed and projected token counts."""
    rng = np.random.default_rng(11)
    axes = rng.normal(size=(BUCKETS, DIMENSIONS))
    places = np.zeros((len(documents), DIMENSIONS))
    for k, ids in enumerate(documents):
        v = np.sqrt(np.bincount(ids.astype(np.int64) * 40503 % BUCKETS, minlength=BUCKETS))
        places[k] = v @ axes / max(1.0, np.linalg.norm(v))
    return hilbert_key(((1 << BITS) / (1 + np.exp(-1.7 * places))).astype(np.int64).clip(0, (1 << BITS) - 1))


def pack(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces (doc_id, start, ids, doc_tokens, sequence_id, offset) of ``docs``.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit integers.
    Each document is its tokens and ``end_id``; null texts count as empty, and a
    repeated row is packed as often as it occurs. All sequences but the last are
    full.
    """
    @tidy
    def encode(frames):
        known = held(WordIds, tokenizer_path)
        end = np.array([end_id], known.type).tobytes()
        for f in frames:
            ids = [known.encode(t or "") + end for t in f["text"]]
            arrays = [np.frombuffer(x, known.type) for x in ids]
            yield pd.DataFrame({"doc_id": f["doc_id"], "curve": curve_key(arrays), "n": [len(a) for a in arrays],
                                "width": known.type.itemsize, "ids": ids})

    encoded = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                          .mapInPandas(encode, "doc_id long, curve long, n long, width int, ids binary")
                          .withColumn("row", F.monotonically_increasing_id()))

    @tidy
    def lay(frames):
        release()
        part, total = TaskContext.get().partitionId(), 0
        for f in frames:
            ends = total + f["n"].cumsum()
            yield pd.DataFrame({"row": f["row"], "part": part, "before": ends - f["n"], "n": f["n"]})
            total = int(ends.iloc[-1]) if len(f) else total

    laid = cut_lineage(encoded.select("curve", "row", "n").repartitionByRange("curve", "row")
                       .sortWithinPartitions("curve", "row").mapInPandas(lay, "row long, part int, before long, n long"))
    totals = sorted(tuple(r) for r in laid.groupBy("part").agg(F.sum("n")).collect())
    starts = np.cumsum([0, *(n for _, n in totals)]).tolist()
    parts = docs.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(totals, starts)], "part int, base long")
    places = laid.join(F.broadcast(parts), "part").select("row", (F.col("base") + F.col("before")).alias("place"))

    @tidy
    def cut(frames):
        release()
        for f in frames:
            out = []
            for doc, place, n, width, ids in zip(f["doc_id"], f["place"], f["n"], f["width"], f["ids"]):
                ids, start = np.frombuffer(ids, f"<u{width}").astype("<u4"), 0
                while start < n:
                    sequence, offset = divmod(place + start, length)
                    end = min(n, start + length - offset)
                    out.append((doc, start, ids[start:end].tobytes(), n, sequence, offset))
                    start = end
            yield pd.DataFrame(out, columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    return encoded.drop("curve").join(places, "row").mapInPandas(
        cut, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of all documents in a folder of tables is packed."""
    return piece_digests(pack(spark.read.parquet(f"{folder}/documents.parquet"),
                              os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with length and checksum in place of their ids."""
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
