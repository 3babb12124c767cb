"""Exact and line deduplication, language identification and packing."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from shelfline.llm import exact_dedup, language_id, line_dedup, packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def docs(spark, texts, extra="x"):
    return spark.createDataFrame([(k, t, extra, extra, 1) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, run string, part int")


def test_exact_duplicates_keep_the_largest_id(spark):
    texts = ["Same", "same", None, "", "É", "é", "x" * 100_000, "X" * 100_000, "one"] + ["copy"] * 200
    rows = docs(spark, texts).union(docs(spark, texts).limit(1))
    got = exact_dedup.exact_duplicates(rows).collect()
    plain = ["".join(c.lower() if c < "\x80" else c for c in t or "") for t in texts]
    same = defaultdict(list)
    for k, t in [*enumerate(plain), (0, "same")]:
        same[t].append(k)
    for r in got:
        t = plain[r.doc_id]
        assert (r.keep_id, r.group_size, r.kept) == (max(same[t]), len(same[t]), r.doc_id == max(same[t]))
        assert r.text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    assert len(got) == len(texts) + 1
    assert exact_dedup.exact_duplicates(rows.limit(0)).count() == 0


def test_repeated_passages_keep_their_first_occurrence(spark):
    passage = "\n".join(f"shared line {k}" for k in range(30))
    own = ["\n".join(f"own {d} {k}" for k in range(6)) for d in range(12)]
    texts = [f"{o}\n{passage}\n" + o.replace("own", "own end") for o in own] + [None, "", "single", "single", "\n\n", own[0]]
    got = {r.doc.doc_id: r for r in line_dedup.drop_repeated_passages(docs(spark, texts)).collect()}
    assert got[0].doc.text == texts[0] and got[0].n_removed == 0
    for k in range(1, 12):
        left = got[k].doc.text.split("\n")
        assert got[k].n_lines == 42 and len(left) == 42 - got[k].n_removed
        assert got[k].n_removed == 30 and left == [x for x in texts[k].split("\n") if "own" in x]
    assert got[12].doc.text is None and got[12].n_lines == 0
    assert [got[k].doc.text for k in (13, 14, 15)] == ["", "single", "single"]
    assert got[0].doc.lang == "x" and got[0].doc.run == "x"
    assert line_dedup.drop_repeated_passages(docs(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("mean_lines", [1, 3, 100])
def test_every_later_pair_of_lines_goes(spark, mean_lines):
    rng = np.random.default_rng(5)
    texts = ["\n".join(f"{x}" for x in rng.zipf(1.3, rng.integers(1, 25)).clip(max=60)) for _ in range(60)]
    texts += ["a\na\na\na\na", "b\na\na\na", "c\nd\nc\nd\nc", "\n".join(texts[0].split("\n") * 3)]
    seen, left = set(), []
    for lines in (t.split("\n") for t in texts):
        gone = set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            if pair in seen:  # of three equal lines, the middle one belongs to the pair before
                gone |= {i + 1} if i and lines[i - 1] == lines[i] == lines[i + 1] else {i, i + 1}
            seen.add(pair)
        left.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    got = {r.doc.doc_id: r.doc.text for r in line_dedup.drop_repeated_passages(docs(spark, texts), mean_lines, 0).collect()}
    assert [got[k] for k in range(len(texts))] == left


def test_passages_of_little_text_stay(spark):
    code = ["if (a) {\n  one();\n  }\n}\n}", "while (b) {\n  two();\n  }\n}\n}"]
    long = ["x\na line of thirty characters 12\n}\n}\nfirst", "y\na line of thirty characters 12\n}\n}\nsecond"]
    long = [t.replace("12", "12, and a few more") for t in long]
    got = {r.doc.doc_id: r.doc.text for r in line_dedup.drop_repeated_passages(docs(spark, code + long)).collect()}
    assert [got[k] for k in range(4)] == [*code, long[0], "y\nsecond"]


def test_phrases_are_longest_matches():
    text = "abracadabra banana"
    step = language_id.suffix_automaton(text)
    for start in range(len(text)):
        for end in range(start + 1, len(text) + 1):
            assert language_id.phrases(step, text[start:end]) == 1
    assert language_id.phrases(step, "abrabanana") == 2
    assert language_id.phrases(step, "zaz") == 3


def test_languages_are_told_apart_on_unseen_words(spark):
    rng = np.random.default_rng(2)
    parts = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["esch", "ung", "ein", "ter"], "cc": ["tion", "eau", "que", "ai"]}
    rows = []
    for k in range(300):
        lang = list(parts)[k % 3]
        words = ["".join(rng.choice(parts[lang], rng.integers(1, 4))) for _ in range(30)]
        rows.append((k, " ".join(words), lang))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn(frame.where("doc_id < 150"))
    found = language_id.identify(frame.where("doc_id >= 150"), model).collect()
    assert np.mean([r.lang_pred == rows[r.doc_id][2] for r in found]) > 0.97
    odd = docs(spark, [None, "", "123 !!", "kalo" * 5000])
    got = {r.doc_id: (r.lang_pred, r.score > 0.5) for r in language_id.identify(odd, model).collect()}
    assert got == {0: ("und", False), 1: ("und", False), 2: ("und", False), 3: ("aa", True)}
    assert language_id.learn(frame.limit(0)) == {}
    assert {r.lang_pred for r in language_id.identify(frame, {}).collect()} == {"und"}


def test_hilbert_curve_visits_neighbours_in_turn():
    side = 8
    points = np.array([(x, y, z) for x in range(side) for y in range(side) for z in range(side)])
    key = packing.hilbert_key(points, bits=3)
    assert sorted(key) == list(range(side ** 3))
    assert (np.abs(np.diff(points[np.argsort(key)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("length", [16, 2048])
def test_packing_keeps_every_token_once(spark, length):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = ["Hello, World's  best\ttext 123", None, "", "ΑΣ ΣΑΣ", "a\x1cb", "naïve café é", "don't <|endoftext|> stop",
             "word " * 3000, "x" * 5000, "same", "same",
             '(see above). "Yes," they said", (a): [b]; "what?!" x_. 5%). it\'s. (c)...']
    rows = docs(spark, texts)
    pieces = packing.pack(rows, TOKENIZER, length).collect()
    for k, t in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        assert {p.doc_tokens for p in own} == {len(ids)}
    at = sorted((p.sequence_id, p.offset, len(p.ids) // 4) for p in pieces)
    ends = np.cumsum([n for *_, n in at]).tolist()
    assert [s * length + o for s, o, _ in at] == [0, *ends[:-1]]
    assert all(o + n <= length for _, o, n in at)
    digests = {(r.doc_id, r.start): r.ids_crc32 for r in packing.piece_digests(packing.pack(rows, TOKENIZER, length)).collect()}
    assert digests == {(p.doc_id, p.start): zlib.crc32(p.ids) for p in pieces}
    assert packing.pack(rows.limit(0), TOKENIZER).count() == 0
