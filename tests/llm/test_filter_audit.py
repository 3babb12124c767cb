import math
import re
from collections import Counter, defaultdict
from itertools import permutations

from shelfline.llm.filter_audit import audit

DOCS = "doc_id long, text string, source string, code string"


def counted_in_every_order(docs, labels):
    least, marks, parts, out = {}, {i: (q, t) for i, q, t in labels}, defaultdict(list), {}
    docs = [(math.inf if i is None else i, *row) for i, *row in docs]
    for i, text, *_ in docs:
        least[text or ""] = min(i, least.get(text or "", i))
    for i, text, part, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": least[text] < i}
        parts[part or ""].append(({f for f in fails if fails[f]}, *marks.get(i, (0, 0))))
    for part, rows in parts.items():
        removed = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                failing = [r for r in rows if f in r[0]]
                removed[f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(r[0] == {f} for r in failing),
                                                   sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone)]
        for (own, order, step), row in out.items():
            if own == part:
                row.append(removed[order[step - 1]])
    return out


def streamed(spark, folder, files, labels):
    """The audit with one micro-batch for each list of documents, in their order."""
    for k, docs in enumerate(files):
        spark.createDataFrame(docs, DOCS).coalesce(1).write.mode("append").parquet(f"{folder}/{k}")
    stream = spark.readStream.schema(DOCS).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
    found = audit(stream, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    return {tuple(r)[:3]: list(r)[3:] for r in found.collect()}


def test_smaller_ids_that_arrive_later_take_earlier_counts_back(spark, tmp_path):
    long = " ".join(f"w{k}" for k in range(60))
    files = [
        [(None, "same", "a", None), (50, "same", "a", None), (51, "same", "b", None), (52, long, "a", None), (53, None, None, None)],
        [(30, "same", "b", None), (30, "same", "b", None), (31, long + " #", "a", None), (32, "", "", None), (54, long, "b", None)],
        [(40, "same", "a", None), (10, "same", None, None), (11, "LOUD " * 70, "a", None), (12, long, "a", None), (30, "same", "b", None)],
    ]
    labels = [(50, 1, 0), (30, 0, 1), (10, 1, 1), (12, 1, None), (52, 1, 0), (99, 1, 1)]
    want = counted_in_every_order([d for f in files for d in f], labels)
    assert streamed(spark, tmp_path / "in order", files, labels) == want
    assert streamed(spark, tmp_path / "reversed", files[::-1], labels) == want


def test_no_documents_give_no_rows(spark, tmp_path):
    assert streamed(spark, tmp_path, [[]], []) == {}
