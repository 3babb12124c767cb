import hashlib

import pytest
from pyspark.sql import functions as F

from shelfline.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def built_in_memory(rows, change):
    """The rows of the manifest, from trees built and climbed with lists."""
    path, subroot = {i: [] for i in range(len(rows))}, {}

    def root(nodes):
        while len(nodes) > 1:
            runs = [nodes[k:k + 8] for k in range(0, len(nodes), 8)]
            for run in runs:
                for k, (_, below) in enumerate(run):
                    for i in below:
                        path[i].append(([h for h, _ in run[:k]], [h for h, _ in run[k + 1:]]))
            nodes = [(digest(*(h for h, _ in run)), [i for _, below in run for i in below]) for run in runs]
        return nodes[0]

    trees = []
    for lang in sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        trees.append(root([(h, [i]) for _, h, i in sorted((r[0], leaf(r, r[4]), i) for i, r in enumerate(rows) if r[2] == lang)]))
        subroot |= dict.fromkeys(trees[-1][1], trees[-1][0])
    top, out = root(trees)[0] if trees else None, []
    for i, row in enumerate(rows):
        folded = leaf(row, change(row[4]))
        for before, after in path[i]:
            folded = digest(*before, folded, *after)
        proof = digest(*(h for before, after in path[i] for h in before + after))
        out.append((row[0], leaf(row, row[4]), subroot[i], top, proof, folded, folded == top))
    return sorted(out)


@pytest.mark.parametrize("rows", [
    [],
    [(1, "a", "en", 3, "Abc", None)],
    [(1, "a", "en", 3, "Abc", None), (2, None, None, None, None, "x")],
    [(k // 2 if k < 9 else k, "é", ["en", "zh", "Z", "é", None, *"abcdef"][k % 11 if k < 60 else 0], k, f"Text {k}"[k % 2:], "x") for k in range(600)],
], ids=["none", "one", "two languages", "many"])
def test_equals_trees_in_memory(spark, monkeypatch, rows):
    monkeypatch.setattr(manifest, "LEAVES_PER_COPY", 16)  # so that upper runs have several copies here too
    found = manifest.manifest(spark.createDataFrame(rows, SCHEMA), F.translate("text", "T", "t"))
    change = lambda text: None if text is None else text.replace("T", "t")
    assert sorted(tuple(r) for r in found.collect()) == built_in_memory(rows, change)


def test_unchanged_rows_lead_to_the_root(spark):
    rows = [(k, "s", "en", 1, str(k), None) for k in range(20)]
    assert all(r.verified for r in manifest.manifest(spark.createDataFrame(rows, SCHEMA)).collect())
