"""Piece encoding, quality scores and language-model scores."""

import os

import numpy as np
import pytest

from shelfline.llm import lm_scoring, piece_encoding, quality

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["Hello  world", " leading and trailing ", "", None, "line\nbreaks\n\nhere", "naïve café 季节 \U0001f600",
         "tabs\tand   many    spaces", "12345 3.14!!", "x" * 300, "aaaa" * 20 + " bbbb", "▁odd", "the the the", "<s> </s> <0x0A>"]


@pytest.mark.parametrize("shared", [0, 1000])
def test_encoding_equals_the_vocabulary_s_own(spark, monkeypatch, shared):
    from sentencepiece import SentencePieceProcessor
    monkeypatch.setattr(piece_encoding, "SHARED_WORDS", shared)
    own = SentencePieceProcessor(model_file=MODEL)
    rng = np.random.default_rng(1)
    parts = ["tion", "ing", "e", "th", "sch", "ou", "ü", "an", "re"]
    texts = TEXTS + [" ".join("".join(rng.choice(parts, rng.integers(1, 6))) for _ in range(50)) for _ in range(20)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, ids int")
    encoded = piece_encoding.encode(docs, MODEL)
    got = {r.doc_id: r for r in piece_encoding.decode(encoded, MODEL).collect()}
    for k, t in enumerate(texts):
        assert got[k].ids == (None if t is None else own.encode(t)), t
        assert got[k].text == (None if t is None else t.replace("▁", " "))
    assert piece_encoding.encode(docs.limit(0), MODEL).count() == 0


def test_quality_is_learned_from_whole_texts(spark):
    rng = np.random.default_rng(2)
    rows = []
    for k in range(400):  # made up for the test: clean words, or words between symbols
        words = ["".join(rng.choice(["ka", "lo", "mi"], 3)) for _ in range(rng.integers(20, 300))]
        rows.append((k, (" " if k % 3 else "%% ").join(words), int(k % 3 > 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality.learn(frame.where("doc_id < 250"), frame)
    got = quality.score(frame.where("doc_id >= 250"), network).collect()
    assert np.mean([(r.score >= 0.5) == bool(rows[r.doc_id][2]) for r in got]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "x" * 10**6)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score(odd, network).collect())
    assert quality.learn(frame, frame.where("quality = 1")) is None
    assert [r.score for r in quality.score(odd, None).collect()] == [0.5] * 3


def test_chunks_cover_every_byte():
    for n in (0, 1, 512, 513, 960, 961, 5000):
        data, owner = quality.chunks([bytes(range(1, 251)) * (n // 250 + 1)][:1] and [(bytes(range(1, 251)) * 21)[:n]])
        assert data.any() == (n > 0) and len(data) == len(owner)
        whole = b"".join(row[:quality.STRIDE].tobytes() for row in data[:-1]) + data[-1].tobytes().rstrip(b"\0")
        assert whole == (bytes(range(1, 251)) * 21)[:n]


@pytest.mark.parametrize("shared", [0, 5, 1000])
def test_model_probabilities_sum_to_one_and_beat_single_words(spark, monkeypatch, shared):
    monkeypatch.setattr(lm_scoring, "SHARED_WORDS", shared)
    rng = np.random.default_rng(3)
    rows = []
    for k in range(200):  # made up for the test: words ending in a go with words ending in a
        end = "ab"[k % 2]
        rows.append((k, " ".join(f"w{min(99, int(rng.zipf(1.5)))}{end}" for _ in range(40))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    learned = docs.where("doc_id % 5 > 0")
    words = sorted({w.encode() for k, t in rows if k % 5 for w in [*t.split(), ""]})
    counted = lm_scoring.count_words(learned)
    assert counted.count() == len(words)
    # texts of one word: P(word, end) / P(end | word) over all words and a new one is the first token's distribution
    ask = spark.createDataFrame([(k, bytes(w).decode()) for k, w in enumerate(words) if w] + [(-1, "zz"), (-2, None), (-3, "zz zz")],
                                "doc_id long, text string")
    got = {r.doc_id: r for r in lm_scoring.score(ask, learned).collect()}
    vocabulary = spark.sparkContext.broadcast(lm_scoring.frequent_words(counted))
    _, model = lm_scoring.seat_all(lm_scoring.count_pairs(learned, vocabulary))
    assert got[-2].n_tokens == 1 and got[-2].n_known == 1 and got[-1].n_known == 1 and got[-3].n_tokens == 3
    assert got[-2].train_tokens == 160 * 41
    count = {}
    for k, t in rows:
        if k % 5:
            for w in [*t.split(), ""]:
                count[w] = count.get(w, 0) + 1
    for k, w in enumerate(words):
        if w:
            base = sum(np.log10((count[x] + 0.5) / (160 * 41 + 0.5 * (len(count) + 1))) for x in (bytes(w).decode(), ""))
            assert got[k].base_score == pytest.approx(base, abs=1e-6)
    held = lm_scoring.score(docs.where("doc_id % 5 = 0"), learned).collect()
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert model.unseen() < 1
    assert lm_scoring.score(docs.limit(0), learned).count() == 0
    assert lm_scoring.score(docs, learned.limit(0)).count() == 200


def test_a_context_s_probabilities_sum_to_one(spark, monkeypatch):
    made, seat_all = [], lm_scoring.seat_all
    monkeypatch.setattr(lm_scoring, "SHARED_WORDS", 0)  # words are then known by their hashes
    monkeypatch.setattr(lm_scoring, "seat_all", lambda pairs: made.append(seat_all(pairs)) or made[-1])
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{min(60, int(rng.zipf(1.4)))}" for _ in range(60)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, "w1 new w1", ""])), "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm_scoring.score(docs, docs.where("doc_id < 60")).collect()}
    seated, model = made[0]
    seats = {(r.before, r.word): r for r in seated.collect()}
    assert all(1 <= r.tables <= r.n for r in seats.values()) and any(1 < r.tables for r in seats.values())
    words = {r.id: r for r in model.words.collect()}

    def chance(before, word):
        """Straight from the definition: sitting down at a table of the word, or by way of the shared restaurant."""
        own, pair = words.get(before), seats.get((before, word))
        customers, room = (own.seen, own.room) if own else (0, 0)
        shared = (words[word].dishes - model.shared_discount) / (model.tables + 1) if word in words else model.unseen()
        return ((pair.n - model.discount * pair.tables if pair else 0) + (1 + model.discount * room) * shared) / (customers + 1)

    for before in [*words, 0]:
        assert sum(chance(before, word) for word in [*words, 0]) == pytest.approx(1)
    for k, text in enumerate([*texts, "w1 new w1", ""]):
        ids = lm_scoring._hashes([b"", *text.encode().split(), b""]).tolist()
        assert got[k] == pytest.approx(sum(np.log10(chance(*pair)) for pair in zip(ids, ids[1:])), abs=1e-3)


def test_a_frequent_word_has_a_fixed_size(spark, monkeypatch):
    pairs = spark.createDataFrame([(k, 0, 1 + k % 3) for k in range(300)] + [(0, k, 1) for k in range(1, 300)], "before long, word long, n long")
    _, model = lm_scoring.seat_all(pairs)
    rows = {r.id: r for r in model.words.collect()}
    assert model.words.count() == len(rows) == 300 and model.words.columns == ["id", "seen", "dishes", "room"]
    assert rows[0].seen == 600 and rows[0].dishes >= 300 and rows[0].room >= 300
    words = spark.createDataFrame([(k, 1 + k % 7) for k in range(100)], "word long, seen long")
    for room in (0, 10, 50, 100):
        monkeypatch.setattr(lm_scoring, "SHARED_WORDS", room)
        assert room - 15 <= len(lm_scoring.frequent_words(words).hashes) <= room


def test_the_whole_word_before_counts(spark):
    # made up for the test: the words before end in the same letter, only the whole word tells what follows
    rows = [(k, " ".join(["mora left", "tira right"][(k + j) % 2] for j in range(9))) for k in range(40)]
    learned = spark.createDataFrame(rows, "doc_id long, text string")
    asked = spark.createDataFrame([(1, "mora left"), (2, "mora right"), (3, "tira right"), (4, "tira left")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm_scoring.score(asked, learned).collect()}
    assert got[1] > got[2] + 1 and got[3] > got[4] + 1
