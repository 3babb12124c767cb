import random

import numpy as np
import pytest

from shelfline.llm.url_filter import ALLOW, BLOCK, RULES, DigestArray, choose, judge


def judged_one_by_one(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut], rest[cut:]
        path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = []
    for verdict, rule in rules:
        own, _, start = rule.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith("/" + start):
            fitting.append((len(rule), len(own), rule, verdict))
    best = max(fitting, default=(0, 0, None, ALLOW))
    return host, path, best[2], best[3]


def test_equals_a_check_of_every_rule(spark):
    rng = random.Random(4)
    hosts = ["example.org", "a.Example.ORG", "badexample.org", "org", "x.y.com", "com", "", "example.net", "é.org", "org."]
    paths = ["", "/", "/es/", "/es", "/en/12", "/en/2?x=/es/", "/fr/a#b", "/de/?q", "?q=1", "#/de/", "//es/", "/é/1"]
    urls = [None, "", "example.org/es/", "http:/example.org/es/", "://org/", "a://b://org/", "http://org/\n/es/"]
    urls += [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(400)]
    rules = [*RULES, (BLOCK, "é.org/é/"), (ALLOW, "y.com/fr/a"), (BLOCK, "com/")]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = judge(pages, rules).collect()
    assert {r.page_id: tuple(r)[2:] for r in rows} == {i: judged_one_by_one(u, rules) for i, u in enumerate(urls)}


def test_colliding_digests_are_told_apart_by_the_rules_themselves():
    rules = [(BLOCK, "a.org/"), (ALLOW, "b.org/"), (BLOCK, "c.org/x")]
    one = lambda text: len(text) % 2  # all but the last share a digest
    array = DigestArray(np.frombuffer(DigestArray.pack(rules, one), np.uint8), one)
    found = choose(array, ["a.org", "b.org", "d.org", "www.c.org"], ["/", "/", "/", "/xy"], [1, 2])
    assert found == [("a.org/", BLOCK), ("b.org/", ALLOW), (None, None), ("c.org/x", BLOCK)]


def test_no_pages_no_rules_and_what_is_no_rule(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert judge(pages.limit(0)).count() == 0
    assert judge(pages, [], BLOCK).first().verdict == BLOCK
    assert judge(pages, [(BLOCK, "A.org/"), (ALLOW, "a.org/")]).first().verdict == BLOCK  # the first of equal rules
    with pytest.raises(ValueError):
        judge(pages, [(BLOCK, "a.org")])
