"""Repeated strings against a search over all starts."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from shelfline.llm import suffix_dedup


def brute(texts, width):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + width] for d in data for i in range(len(d) - width + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - width + 1):
            if count[d[i:i + width]] > 1:
                gone[i:i + width] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("seed, width", [(1, 40), (2, 40), (3, 64), (4, 400)])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, seed, width):
    monkeypatch.setattr(suffix_dedup, "PART_BYTES", 1500)  # the driver's copy; workers have their own
    rng = np.random.default_rng(seed)
    letters = list("abcdefgh é")

    def text(n):
        return "".join(rng.choice(letters, n))

    shared = [text(int(n)) for n in rng.integers(width, 4 * width, 6)]
    texts = [None, "", "short", "ab" * width, "ab" * width, "a" * 3 * width, text(5 * width)]
    texts.append(texts[-1])
    for _ in range(50):
        parts = []
        for _ in range(rng.integers(1, 4)):
            s = shared[rng.integers(6)]
            a = int(rng.integers(0, len(s) // 2))
            parts += [text(int(rng.integers(0, width))), s[a:a + int(rng.integers(width // 2, 3 * width))]]
        texts.append("".join(parts))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, mark string")
    runs = suffix_dedup.repeated_runs(docs.repartition(3), width)
    got = {r.doc_id: (r.n_bytes, sum(x.end - x.start for x in r.runs), len(r.runs), r.kept_sha256) for r in runs.collect()}
    assert [got[k] for k in range(len(texts))] == brute(texts, width)
    if seed == 1:
        left = {r.doc_id: r for r in suffix_dedup.without_runs(docs, runs).collect()}
        assert left[0].text is None and left[2].text == "short" and left[3].text == "" and left[7].text == ""
        assert left[0].mark == "x"
        assert suffix_dedup.repeated_runs(docs.limit(0), width).count() == 0
