"""Text probabilities from a hierarchical Pitman-Yor language model.

Each word is a restaurant whose customers are the words that follow it. Customers sit
at tables by the Chinese restaurant process, and each table sends one customer to the
restaurant that all words share, whose own new tables are words never seen. Seatings
are Gibbs samples, and tables are averaged over them.

Pairs of words, their counts and tables are Spark tables. A text is first scored as if
all its pairs were new, which takes one figure for each word. A join then adds what each
pair gains by having been seen. Tasks hold the figures of frequent words; those of other
words are joined.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.language_id import held_out
from shelfline.llm.tables import release, stored, tidy

STRENGTH = 1.0
SWEEPS, SAMPLES = 2, 2
#: Frequent words that every task holds. The others are joined.
SHARED_WORDS = 1 << 19
#: Words outside that table have numbers from here on.
OTHERS = 1 << 62
#: Characters of text that are split into words at once.
PART_CHARS = 1 << 22
END = b""
#: In place of the word before, marks rows about a text and about a single word.
TEXT, SINGLE = -1, -2


def tokens(texts) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """(distinct words, number of every token's word and of the word before it, tokens
    of each text). The end after each text is the empty word, as is the start."""
    number: dict[bytes, int] = defaultdict(count().__next__)
    start = number[END]
    ids = [np.fromiter(map(number.__getitem__, [*(t or "").encode().lower().split(), END]), np.int64) for t in texts]
    flat = np.concatenate(ids) if ids else np.zeros(0, np.int64)
    return list(number), flat, np.r_[start, flat[:-1]][:len(flat)], np.array([len(x) for x in ids], np.int64)


def _parts(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames of some megabytes of text."""
    for f in frames:
        part = f["text"].str.len().fillna(0).cumsum() // PART_CHARS
        yield from (rows for _, rows in f.groupby(part.to_numpy()))


def _hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes, of which 62 bits are kept, as numbers from OTHERS on."""
    return (pd.util.hash_array(np.array(words, object), categorize=False) >> np.uint64(2)).astype(np.int64) | OTHERS


def count_words(docs: DataFrame) -> DataFrame:
    """(word, seen): how often each word and the end occur, by the word's hash."""
    @tidy
    def run(frames):
        release()
        for f in _parts(frames):
            words, ids, *_ = tokens(f["text"])
            yield pd.DataFrame({"word": _hashes(words), "n": np.bincount(ids, minlength=len(words))})
    return docs.select("text").mapInPandas(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("seen"))


class Vocabulary:
    """Numbers of the frequent words, by falling frequency."""

    def __init__(self, hashes: np.ndarray):
        self.number = np.argsort(hashes).astype(np.int32)
        self.hashes = hashes[self.number]

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """The number of each word; of others, the hash."""
        own = _hashes(words)
        if not len(self.hashes):
            return own
        at = np.searchsorted(self.hashes, own).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[at] == own, self.number[at], own)


def frequent_words(words: DataFrame) -> Vocabulary:
    """At most SHARED_WORDS words: all that are seen more often than some number of times."""
    step = F.floor(F.log2("seen") * 8)
    steps = sorted(words.groupBy(step.alias("step")).count().collect(), reverse=True)
    room = np.cumsum([r["count"] for r in steps]) <= SHARED_WORDS
    if not room.any():
        return Vocabulary(np.zeros(0, np.int64))
    top = words.where(step >= steps[int(room.sum()) - 1].step).toArrow()
    return Vocabulary(top.column("word").to_numpy()[np.lexsort((top.column("word"), -top.column("seen").to_numpy()))])


def count_pairs(docs: DataFrame, vocabulary: Broadcast[Vocabulary]) -> DataFrame:
    """(before, word, n): how often each word follows each other word."""
    @tidy
    def run(frames):
        for f in _parts(frames):
            words, ids, before, _ = tokens(f["text"])
            number = vocabulary.value(words)
            pairs, n = np.unique(before * len(words) + ids, return_counts=True)
            yield pd.DataFrame({"before": number[pairs // len(words)], "word": number[pairs % len(words)], "n": n})
    return docs.select("text").mapInPandas(run, "before long, word long, n long").groupBy("before", "word").agg(F.sum("n").alias("n"))


def seat(n: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables of each pair with n customers, averaged over samples.

    ``opening`` is the weight of a new table. The first 16 customers are seated one by
    one, later ones in blocks that double, each with the chances at its start.
    """
    total = np.zeros(len(n))
    for _ in range(SAMPLES):
        tables, seated, block, left = np.ones(len(n)), 1, 1, np.flatnonzero(n > 1)
        while len(left):
            new = opening[left]
            chance = new / (seated - discount * tables[left] + new)
            tables[left] += rng.binomial(np.minimum(block, n[left] - seated), chance.clip(0, 1))
            seated += block
            block = 1 if seated < 16 else seated
            left = left[n[left] > seated]
        total += tables
    return total / SAMPLES


def _discount(once: int | None, twice: int | None) -> float:
    return float(np.clip((once or 0) / max(1, (once or 0) + 2 * (twice or 0)), 0.1, 0.95))


class Restaurants:
    """Each word's figures: how often it was ``seen``, the tables where it is served
    (``dishes``) and those in its own restaurant (``room``)."""

    def __init__(self, seated: DataFrame, discount: float):
        dish = seated.select(F.col("word").alias("id"), F.col("n").alias("seen"), F.col("tables").alias("dishes"), F.lit(0.0).alias("room"))
        room = seated.select(F.col("before").alias("id"), F.lit(0).alias("seen"), F.lit(0.0).alias("dishes"), F.col("tables").alias("room"))
        self.words = stored(dish.union(room).groupBy("id").agg(*(F.sum(c).alias(c) for c in ("seen", "dishes", "room"))))
        self.discount = discount
        sums = self.words.agg(F.count("*").alias("words"), F.sum("seen").alias("seen"), F.sum("dishes").alias("dishes"),
                              F.count_if(F.col("dishes") < 1.5).alias("once"), F.count_if(F.col("dishes").between(1.5, 2.5)).alias("twice")).first()
        self.size, self.tokens, self.tables = sums.words, sums.seen or 0, sums.dishes or 0.0
        self.shared_discount = _discount(sums.once, sums.twice)

    def unseen(self) -> float:
        """Probability of all words never seen, in the shared restaurant."""
        return (STRENGTH + self.shared_discount * self.size) / (self.tables + STRENGTH)

    def shared(self) -> Column:
        """Probability of a word in the shared restaurant."""
        return (F.col("dishes") - self.shared_discount) / (self.tables + STRENGTH)

    def new_table(self) -> Column:
        """Weight of a new table in a word's own restaurant."""
        return STRENGTH + self.discount * F.col("room")

    def alone(self) -> Column:
        """log10 of a word's share in a text's probability if all its pairs were new: its
        own in the shared restaurant, and the next word's way there."""
        return F.log10(self.shared()) + F.log10(self.new_table() / (F.col("seen") + STRENGTH))

    def opening(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with the weight of a new table for the word after the one before."""
        for key, figure in (("before", self.new_table()), ("word", self.shared())):
            own = self.words.select(F.col("id").alias(key), figure.alias(f"_{key}"))
            frequent = F.col(key) < OTHERS
            pairs = (pairs.where(frequent).join(F.broadcast(own.where(frequent)), key)  # at most SHARED_WORDS rows
                     .unionByName(pairs.where(~frequent).join(own.where(~frequent), key)))
        return pairs.withColumn("opening", F.col("_before") * F.col("_word")).drop("_before", "_word")


def seat_all(pairs: DataFrame) -> tuple[DataFrame, Restaurants]:
    """(before, word, n, tables) and the totals. Each sweep draws with the totals of the
    one before, the first with one table for each pair."""
    once = pairs.where("n = 1").withColumn("tables", F.lit(1.0))
    more = pairs.where("n > 1")
    sums = pairs.agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    discount = _discount(sums.once, sums.twice)
    model = Restaurants(pairs.withColumn("tables", F.lit(1.0)), discount)
    for sweep in range(SWEEPS):
        @tidy
        def run(frames, sweep=sweep):
            for f in frames:
                rng = np.random.default_rng([sweep, int(f["before"].sum() % OTHERS), int(f["word"].sum() % OTHERS)])
                f["tables"] = seat(f["n"].to_numpy(), f["opening"].to_numpy(), discount, rng)
                yield f[["before", "word", "n", "tables"]]
        seated = once.unionByName(stored(model.opening(more).mapInPandas(run, "before long, word long, n long, tables double")))
        model = Restaurants(seated, discount)
    return seated, model


def score(docs: DataFrame, learned: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row
    of ``docs``, with a model of the texts in ``learned``.

    Tokens are the words between ASCII white space with A-Z lower-cased, and an
    end. ``score`` is the log10 probability of the text, in which all words never
    seen share one probability. ``base_score`` is that of single words with half
    a count added to each. Null texts count as empty. Without any text to learn
    from, every word is new.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(frequent_words(stored(count_words(learned))))
    seated, model = seat_all(stored(count_pairs(learned, vocabulary)))
    floor = model.tokens + 0.5 * (model.size + 1)
    new_word, new_base = float(np.log10(model.unseen())), float(np.log10(0.5 / floor))
    base = F.log10((F.col("seen") + 0.5) / F.lit(floor))
    top = model.words.where(F.col("id") < OTHERS).select("id", model.alone().alias("alone"), base.alias("base")).toArrow()
    order = np.argsort(top.column("id").to_numpy())
    figures = spark.sparkContext.broadcast(tuple(top.column(c).to_numpy()[order] for c in ("alone", "base")))

    @tidy
    def run(frames):
        alone, log_base = figures.value
        place, before = TaskContext.get().partitionId() << 33, 0
        for f in _parts(frames):
            words, ids, previous, sizes = tokens(f["text"])
            number, doc = vocabulary.value(words), np.repeat(np.arange(len(f)), sizes)
            row = place + before + np.arange(len(f))
            before += len(f)
            held = number < OTHERS
            at = np.where(held, number, 0)
            own = [np.where(held, x[at] if len(x) else 0.0, new)[ids] for x, new in ((alone, new_word), (log_base, new_base))]
            yield pd.DataFrame({"row": row, "before": TEXT, "word": row, "n": 1, "doc_id": f["doc_id"].to_numpy(), "n_tokens": sizes,
                                "n_known": np.bincount(doc, held[ids], len(f)).astype(np.int64),
                                "score": np.bincount(doc, own[0], len(f)), "base_score": np.bincount(doc, own[1], len(f))})
            pairs, n = np.unique((previous * len(words) + ids) * len(f) + doc, return_counts=True)
            pairs, owner = np.divmod(pairs, len(f))
            yield pd.DataFrame({"row": row[owner], "before": number[pairs // len(words)], "word": number[pairs % len(words)], "n": n})
            rare = np.flatnonzero(~held[ids])
            singles, n = np.unique(ids[rare] * len(f) + doc[rare], return_counts=True)
            yield pd.DataFrame({"row": row[singles % len(f)], "before": SINGLE, "word": number[singles // len(f)], "n": n})

    def whole(frames):
        for f in run(frames):  # rows about pairs and single words lack a text's columns
            yield f.reindex(columns=[*names, "score", "base_score"]).astype({c: "Int64" for c in names})

    names = ["row", "before", "word", "n", "doc_id", "n_tokens", "n_known"]
    parts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        whole, ", ".join(f"{c} long" for c in names) + ", score double, base_score double")
    gain = F.log10(1 + (F.col("n") - model.discount * F.col("tables")) / F.col("opening"))
    pairs = model.opening(seated).select("before", "word", gain.cast("float").alias("more"), F.lit(0.0).alias("more_base"))
    rare = model.words.where(F.col("id") >= OTHERS).select(
        F.lit(SINGLE).cast("long").alias("before"), F.col("id").alias("word"), (model.alone() - new_word).cast("float").alias("more"), (base - new_base).alias("more_base"))
    found = F.when((F.col("before") == SINGLE) & F.col("more").isNotNull(), F.col("n")).otherwise(0)

    def total(own: str, more: str) -> Column:
        return F.sum(F.coalesce(own, F.lit(0.0)) + F.col("n") * F.coalesce(more, F.lit(0.0)))

    return (parts.join(pairs.union(rare), ["before", "word"], "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), F.sum(F.coalesce("n_known", F.lit(0)) + found).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), total("base_score", "more_base").alias("base_score"),
        total("score", "more").alias("score")).drop("row"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document in a folder of tables, learned from four
    fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score(docs, docs.where(~held_out(1, 5))).select(
        "doc_id", held_out(1, 5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
