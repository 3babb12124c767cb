"""SentencePiece encoding and decoding over a relational lattice.

A text is a sequence of words, each with the space before it, and no piece
reaches into the next word. The most frequent words of the corpus are encoded
as a relation: their substrings, up to the longest piece, are joined with the
piece table, the matches are grouped by word, and a fold over each word's
lattice picks its pieces. Every task holds these words and looks them up. Words
outside that table of bounded size get the same fold where they occur.

The vocabulary ranks its pieces by merge order. The fold therefore joins
the best-ranked neighbours first; a path of best total score, as for pieces with
probabilities, would give other ids.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: Frequent words that every task holds. It bounds their memory, not what is encoded.
SHARED_WORDS = 100_000
#: Words that a worker remembers before it starts anew; a bound on memory only.
MEMORY_WORDS = 400_000
#: Words that are longer are encoded where they occur.
WORD_LETTERS = 48

RUNS = re.compile(" +[^ ]*")


class Pieces:
    """A vocabulary: ids, ranks and bytes of its pieces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        every = range(model.vocab_size())
        self.text = {model.id_to_piece(i): i for i in every
                     if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self.rank = {p: model.get_score(i) for p, i in self.text.items()}
        self.byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = [b""] * len(every)
        for p, i in self.text.items():
            self.bytes[i] = p.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte):
            self.bytes[i] = bytes([b])
        self.longest = max(map(len, self.text))
        joined = {b for p in self.text for a, b in zip(p, p[1:]) if a.isalnum()}
        #: Marks that no piece joins to a letter or digit before them.
        self.apart = "".join(c for c in ".,;:!?$%&*#|" if c not in joined)

    def ids(self, parts: list[str]) -> list[int]:
        """Ids of the parts; characters without a piece become bytes."""
        return [i for p in parts for i in ([self.text[p]] if p in self.text else [self.byte[b] for b in p.encode()])]

    def merge(self, word: str) -> list[str]:
        """Join the best-ranked neighbours, the first of equals, until none fit."""
        parts, rank, none = list(word), self.rank.get, -np.inf
        fits = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while fits and (best := max(fits)) != none:
            k = fits.index(best)
            parts[k] += parts.pop(k + 1)
            del fits[k]
            if k:
                fits[k - 1] = rank(parts[k - 1] + parts[k], none)
            if k < len(fits):
                fits[k] = rank(parts[k] + parts[k + 1], none)
        return parts


def words_of(text: str) -> list[str]:
    """The text's words, each with the spaces before it."""
    text = text.replace(SPACE, " ")
    if not text:
        return []
    return RUNS.findall(" " + text) if "  " in text or text[0] == " " else [" " + w for w in text.split(" ")]


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """(word, cuts) of a column of distinct words: where each piece ends.

    The lattice has an edge for every substring that is a piece. The fold starts
    from single characters and takes away one boundary at a time.
    """
    spark = words.sparkSession
    table = spark.createDataFrame([(p.replace(SPACE, " "), r) for p, r in pieces.rank.items() if len(p) > 1], "piece string, rank double")
    size = F.length("word")
    edges = (words.select("word", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
             .select("word", "start", F.explode(F.sequence(F.lit(2), F.greatest(F.lit(2), F.least(F.lit(pieces.longest), size - F.col("start"))))).alias("n"))
             .withColumn("piece", F.substring("word", F.col("start") + 1, F.col("n")))
             .where(F.length("piece") == F.col("n"))
             .join(F.broadcast(table), "piece"))  # the vocabulary has a fixed size
    lattice = edges.groupBy("word").agg(F.map_from_entries(F.collect_list(
        F.struct(F.col("start") * 1000 + F.col("start") + F.col("n"), "rank"))).alias("edges"))

    def join_best(cuts, _):
        fits = F.transform(F.sequence(F.lit(0), F.size(cuts) - 3), lambda i: F.struct(
            F.element_at("edges", F.get(cuts, i) * 1000 + F.get(cuts, i + 2)).alias("rank"), (-i).alias("at")))
        best = F.array_max(F.filter(fits, lambda x: x["rank"].isNotNull()))
        return F.when(F.size(cuts) < 3, cuts).otherwise(F.coalesce(
            F.transform(F.array(best), lambda b: F.when(b.isNotNull(), F.filter(cuts, lambda _, i: i != 1 - b["at"])))[0], cuts))

    singles = F.sequence(F.lit(0), size)
    folded = F.aggregate(F.sequence(F.lit(1), size), singles, join_best)
    return words.join(lattice, "word", "left").select(
        "word", F.when(F.col("edges").isNull(), singles).otherwise(folded).alias("cuts"))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts."""
    def run(frames):
        from collections import Counter
        for f in frames:
            seen: Counter = Counter()
            for text in f["text"]:
                seen.update(words_of(text or ""))
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
    return docs.select("text").mapInPandas(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordIds(dict):
    """Word -> its ids; words that aren't there are encoded and kept for a while."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces
        self.shared: dict[str, bytes] = {}

    def share(self, words: dict[str, bytes]) -> None:
        """Take over the ids of frequent words and never forget them."""
        self.shared = words
        self.update(words)

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(self.pieces.apart)
        if stem and stem != word and stem[-1].isalnum():
            return self[stem] + self[word[len(stem):]]
        if "\n" in word and word != "\n":  # pieces hold no line break
            return b"".join(self[x] for x in re.split("(\n)", word) if x)
        return self._keep(word, array("i", self.pieces.ids(self.pieces.merge(word.replace(" ", SPACE)))).tobytes())

    def _keep(self, word: str, ids: bytes) -> bytes:
        if len(word) < WORD_LETTERS:
            if len(self) >= MEMORY_WORDS:
                self.clear()
                self.update(self.shared)
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_ids(model_path: str) -> WordIds:
    """The worker's own word table, which its next tasks use too."""
    return WordIds(Pieces(model_path))


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``, as the vocabulary's own encoder
    gives them. A null text has null ids, an empty one none."""
    pieces = Pieces(model_path)
    frequent = (count_words(docs).where(F.length("word") <= WORD_LETTERS).orderBy(F.desc("n"), "word")
                .limit(SHARED_WORDS).select("word"))
    given = {}
    for word, cuts in encode_words(frequent, pieces).toPandas().itertuples(index=False):
        parts = [word[a:b].replace(" ", SPACE) for a, b in zip(cuts, cuts[1:])]
        given[word] = np.array(pieces.ids(parts), "<i4").tobytes()
    shared = docs.sparkSession.sparkContext.broadcast(given)

    def run(batches):
        known = word_ids(model_path)
        known.share(shared.value)
        for batch in batches:
            ids = [None if t is None else b"".join(map(known.__getitem__, words_of(t))) for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(x or b"") // 4 for x in ids)])
            offsets = pa.array(ends.astype(np.int32), mask=np.array([x is None for x in ids] + [False]))
            flat = pa.array(np.frombuffer(b"".join(x or b"" for x in ids), "<i4"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, flat)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with a column text made from ids; null ids give a null text."""
    names = [c for c in encoded.columns if c != "text"]
    table = encoded.sparkSession.sparkContext.broadcast(Pieces(model_path).bytes)

    def run(batches):
        for batch in batches:
            text = [None if x is None else b"".join(map(table.value.__getitem__, x.tolist())).decode(errors="replace")[1:]
                    for x in (s.values.to_numpy() if s.is_valid else None for s in batch.column("ids"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(text, pa.string())], [*names, "text"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*names).schema)
    return encoded.select(*names).mapInArrow(run, f"{kinds}, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all documents in a folder of tables, and the text that they
    decode to, as its length and checksum."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), path), path)
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                        F.length("text").cast("long").alias("n_letters"), F.crc32("text").alias("text_crc32"))
