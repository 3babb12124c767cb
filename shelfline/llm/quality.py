"""Document quality from a convolutional network over bytes.

A text is cut into overlapping chunks that cover it whole. Learned filters read
eight bytes at every fourth place; each filter's strongest answer in a chunk is
kept, and the chunks' verdicts are averaged into one probability. Training and
scoring are numpy; Spark deals out the documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.language_id import held_out

CHUNK, STRIDE, BLOCK = 512, 448, 4
CODE, FILTERS = 8, 16
#: Labelled documents of each class that the filters are learned from, about.
SAMPLE_DOCUMENTS = 1500
EPOCHS, RATE, BATCH = 8, 0.01, 50
MIN_SCORE = 0.3
#: Chunks that are read at once; a bound on memory only.
CHUNKS_AT_ONCE = 4096


def chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(chunks x CHUNK bytes, document of each chunk); every byte is in a chunk."""
    counts = [max(1, -(-(len(t) - CHUNK + STRIDE) // STRIDE)) for t in texts]
    out, k = np.zeros((sum(counts), CHUNK), np.uint8), 0
    for text, n in zip(texts, counts):
        data = np.frombuffer(text, np.uint8)
        for i in range(n):
            part = data[i * STRIDE:i * STRIDE + CHUNK]
            out[k, :len(part)] = part
            k += 1
    return out, np.repeat(np.arange(len(texts)), counts)


class ByteNetwork:
    """Filters over byte codes, chunk maximum, one logit averaged over chunks."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.codes = rng.normal(size=(256, CODE)).astype(np.float32)
        self.weights = [rng.normal(size=(2 * BLOCK * CODE, FILTERS)).astype(np.float32) / 8,
                        np.zeros(FILTERS, np.float32), rng.normal(size=FILTERS).astype(np.float32) / 4,
                        np.zeros(1, np.float32)]

    def _pooled(self, data: np.ndarray):
        filters, bias = self.weights[:2]
        blocks = self.codes[data].reshape(len(data), CHUNK // BLOCK, BLOCK * CODE)
        half = BLOCK * CODE
        answers = (blocks @ filters[:half])[:, :-1] + (blocks @ filters[half:])[:, 1:]
        return blocks, answers, np.maximum(answers.max(axis=1) + bias, 0)

    def score(self, texts: list[bytes]) -> np.ndarray:
        data, owner = chunks(texts)
        logits = np.concatenate([self._pooled(data[k:k + CHUNKS_AT_ONCE])[2] @ self.weights[2]
                                 for k in range(0, len(data), CHUNKS_AT_ONCE)])
        mean = np.bincount(owner, logits, len(texts)) / np.bincount(owner, minlength=len(texts)) + self.weights[3]
        return 1 / (1 + np.exp(-mean.clip(-50, 50)))

    def fit(self, texts: list[bytes], labels: np.ndarray, seed: int = 4) -> ByteNetwork:
        """Adam on the log loss, each class weighing the same."""
        rng = np.random.default_rng(seed)
        share = np.bincount(labels, minlength=2) / len(labels)
        weight = 0.5 / share[labels]
        moments, step = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights], 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(texts))
            for k in range(0, len(order), BATCH):
                own = order[k:k + BATCH]
                step += 1
                for w, g, (m, v) in zip(self.weights, self._slopes([texts[i] for i in own], labels[own], weight[own]), moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self

    def _slopes(self, texts, labels, weight):
        data, owner = chunks(texts)
        blocks, answers, pooled = self._pooled(data)
        counts = np.bincount(owner)
        mean = np.bincount(owner, pooled @ self.weights[2]) / counts + self.weights[3]
        off = weight * (1 / (1 + np.exp(-mean.clip(-50, 50))) - labels) / len(texts)
        each = (off / counts)[owner].astype(np.float32)
        back = each[:, None] * self.weights[2] * (pooled > 0)
        at, row = answers.argmax(axis=1), np.arange(len(data))[:, None]
        filters = np.concatenate([np.einsum("cf,cfd->df", back, blocks[row, at + k]) for k in (0, 1)])
        return filters, back.sum(axis=0), each @ pooled, np.array([off.sum()], np.float32)


def learn(docs: DataFrame, labels: DataFrame) -> ByteNetwork | None:
    """Network fitted on about SAMPLE_DOCUMENTS labelled texts of each class;
    None unless both classes occur."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")
                          ).where("doc_id is not null and quality in (0, 1)").dropDuplicates(["doc_id"])
    totals = {r["quality"]: r["n"] for r in known.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return None
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("quality") == 1, SAMPLE_DOCUMENTS / totals[1]).otherwise(SAMPLE_DOCUMENTS / totals[0])
    sample = known.where(chance < share)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").toPandas().sort_values("doc_id")
    if rows["quality"].nunique() < 2:
        return None
    return ByteNetwork().fit([(t or "").encode() for t in rows["text"]], rows["quality"].to_numpy(np.int64))


def score(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the probability of good quality.

    Null texts count as empty. Without a network every score is 0.5.
    """
    def run(frames):
        for f in frames:
            for k in range(0, len(f), 500):
                part = f.iloc[k:k + 500]
                texts = [(t or "").encode() for t in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": network.score(texts) if network else 0.5})
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document in a folder of tables, learned from four fifths
    of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(0, 5))
    return score(docs, learn(docs, labels)).select(
        "doc_id", held_out(0, 5).alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))
