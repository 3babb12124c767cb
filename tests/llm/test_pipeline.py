"""The pipeline's stages on a small corpus in two made-up languages."""

import os

import numpy as np

import corpus_pipeline

PARTS = {"aa": ["ka", "lo", "mi", "ru", "ta", "ne"], "bb": ["esch", "ung", "ein", "ter", "licht", "vor"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choice(PARTS[lang], rng.integers(2, 5))) for _ in range(words))


def test_one_occurrence_of_everything_shared_stays(spark, tmp_path):
    rng = np.random.default_rng(8)
    passage, lines = prose(rng, "aa", 90), "\n".join(prose(rng, "bb", 9) for _ in range(8))
    own = [prose(rng, "ab"[k % 2] * 2, 120) for k in range(60)]
    texts = [*own]
    for k in (0, 2, 4):  # a passage inside a line, found as a repeated string
        texts[k] = f"{own[k][:300]} {passage} {own[k][300:]}"
    for k in (1, 3, 5):
        texts[k] = f"{own[k]}\n{lines}\nend {k}"
    texts += [own[10], own[10] + " ka", passage, None, "", "12 34 ..."]
    rows = [(k, t, "ab"[k % 2] * 2 if k < 60 else None, "s", len(t or "")) for k, t in enumerate(texts)]
    rows.append(rows[20])  # a repeated row is one document
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        path = f"{tmp_path}/{name}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
    left = {r.doc_id: r.text for r in docs.collect()}
    whole = "\n".join(left.values())
    assert whole.count(passage[100:-100]) == 1 and whole.count(lines) == 1
    assert all(left.values()) and not {63, 64, 65} & set(left)
    assert left[20] == own[20]
    assert all(own[k][:250] in left[k] for k in range(60) if k != 10)
    assert sum(own[10][:250] in t for t in left.values()) == 1

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left)


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    assert os.environ["TOKENIZER_DIR"]
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
