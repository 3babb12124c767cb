"""Language identification by cross-parsing entropy.

Each language is learned as a suffix automaton of its frequent words. A text is
parsed into the longest phrases that occur in a language's words; the language
that needs the fewest phrases for the text's letters wins. Phrases don't cross
word ends, so the phrases of a word are counted once and reused.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.tables import held, tidy

UNKNOWN = "und"
#: Labelled documents per language that the words are learned from, about.
SAMPLE_DOCUMENTS = 500
#: Letters of a language's most frequent words that its automaton holds.
LEXICON_LETTERS = 60_000

#: A worker remembers at least this many words that it met last, and at most twice as
#: many; a bound on memory only.
MEMORY_WORDS = 80_000


class Automaton(NamedTuple):
    """Ways from state to state by letters, starting from state 0.

    Four of five states have a single way. It is kept in ``letters`` and ``targets``,
    which take far less memory than a mapping for every state; ``forks`` holds all ways
    of the other states and of the first one, and None for the rest.
    """

    letters: str
    targets: array
    forks: list[dict[str, int] | None]


NO_LETTER = "\ud800"  # half a surrogate pair, which no text holds


def suffix_automaton(text: str) -> Automaton:
    """The automaton that accepts exactly the text's substrings."""
    step, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    one = [next(iter(ways.items()), (NO_LETTER, 0)) for ways in step]
    return Automaton("".join(c for c, _ in one), array("i", [to for _, to in one]),
                     [ways if len(ways) > 1 or not k else None for k, ways in enumerate(step)])


def phrases(automaton: Automaton, text: str) -> int:
    """Number of longest matches that the text is made of; a character that the
    automaton lacks is a phrase of its own."""
    letters, targets, forks = automaton
    count = state = 0
    for c in text:
        ways = forks[state]
        if ways is not None:
            after = ways.get(c)
        else:
            after = targets[state] if letters[state] == c else None
        if after is None:
            count += state > 0
            after = forks[0].get(c, 0)
            count += not after
        state = after
    return count + (state > 0)


class PhraseCounts(dict):
    """Word -> letters and phrases in every language, packed into one integer."""

    def __init__(self, lexicons: tuple[str, ...]):
        super().__init__()
        self.older: dict[str, int] = {}
        self.automata = [suffix_automaton(x) for x in lexicons]

    def __missing__(self, word: str) -> int:
        packed = self.older.get(word)
        if packed is None:
            packed = self.count(word)
        if len(word) < 50:
            if len(self) >= MEMORY_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = packed
        return packed

    def count(self, word: str) -> int:
        packed = 0
        for part in "".join(c if c.isalpha() else " " for c in word.lower()).split():
            packed += len(part)
            for k, automaton in enumerate(self.automata, 1):
                packed += phrases(automaton, f" {part} ") << 40 * k
        return packed


def learn(labelled: DataFrame) -> dict[str, str]:
    """Language -> its most frequent words, from rows with text and lang."""
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    totals = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not totals:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, SAMPLE_DOCUMENTS / n))))
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    words = (known.where(chance < F.element_at(share, F.col("lang")))
             .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''")
             .groupBy("lang", "word").agg(F.count("*").alias("n"))
             .withColumn("letters", F.sum(F.length("word") + 1).over(order))
             .where(F.col("letters") <= LEXICON_LETTERS)
             .groupBy("lang").agg(F.array_join(F.collect_list("word"), " ").alias("words")))
    return {r["lang"]: f" {r['words']} " for r in words.orderBy("lang").collect()}


def language(text: Column, lexicons: dict[str, str]) -> Column:
    """Struct (lang_pred, score) of a text.

    The score is the winner's share of the weight 2^-phrases over all languages.
    A null text, one without letters, or any text when nothing was learned is
    ``und`` with score 0. Ties go to the alphabetically first language.
    """
    names, words = list(lexicons), tuple(lexicons.values())

    @F.pandas_udf("lang_pred string, score double")
    @tidy
    def run(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counts, field = held(PhraseCounts, words), (1 << 40) - 1
        for texts in series:
            found = []
            for t in texts:
                packed = sum(map(counts.__getitem__, (t or "").split()))
                if not packed & field or not names:
                    found.append((UNKNOWN, 0.0))
                    continue
                n = np.array([packed >> 40 * k & field for k in range(1, len(names) + 1)], float)
                best = int(n.argmin())
                found.append((names[best], float(1 / np.exp2(np.maximum(n[best] - n, -1000)).sum())))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return run(text)


def identify(docs: DataFrame, lexicons: dict[str, str]) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``."""
    return docs.select("doc_id", language(F.col("text"), lexicons).alias("found")).select("doc_id", "found.*")


def held_out(remainder: int, parts: int):
    """Whether a document belongs to the part that nothing is learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == remainder, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document in a folder of tables, learned from three
    quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs, learn(docs.where(~held_out(2, 4))))
    return found.select("doc_id", held_out(2, 4).alias("held_out"), "lang_pred", "score")
