"""Ranked search against a direct computation over small made-up texts."""

import math
import random
import re
from collections import Counter

from loadlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranked(docs, items, top=10):
    """(item, rank, document, score) by the definition, one document at a time."""
    bags = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n, length = len(bags), sum(sum(b.values()) for _, b in bags)
    holders = Counter(t for _, b in bags for t in b)
    wanted = {}
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(terms(text))
    out = set()
    for item, words in wanted.items():
        scores = []
        for doc, bag in bags:
            level = 10 + 90 * sum(bag.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * level))
                        for t in words if t in bag)
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top])}
    return out


def made_up_rows():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdEÉß7", k=rng.randint(1, 5))) for _ in range(300)]

    def prose(n):
        return "".join(rng.choice(words) + rng.choice([" ", "-", "\n", "_", ", ", "\x7f"]) for _ in range(n))

    docs = [(i, prose(rng.randint(1, 200))) for i in range(80)]
    docs += [(1000 - i, "one text in many copies: " + words[3]) for i in range(60)]
    docs += [(2000, None), (2001, ""), (2002, " .,- "), (None, prose(20)), (5000, prose(30000)), (-4, "Ünïcode " + words[3]), (-4, "Ünïcode " + words[3])]
    items = [(i, prose(rng.randint(1, 20))) for i in range(12)]
    items += [(20, "many copies"), (21, None), (22, ""), (23, "nowhere-to-be-found"), (24, words[3]), (None, "copies"), (25, "ünïcode"), (24, "again many")]
    return docs, items


def as_tables(spark, docs, items):
    return (spark.createDataFrame([(*r, "clash", 1) for r in docs], "doc_id long, text string, hash string, level int").repartition(4),
            spark.createDataFrame([(*r, 0.5) for r in items], "item_id long, text string, score double"))


def test_ranking_matches_a_direct_computation(spark):
    docs, items = made_up_rows()
    got = [tuple(r) for r in lexical_search.search(*as_tables(spark, docs, items)).collect()]
    assert len(got) == len(set(got)) and set(got) == ranked(docs, items)


def test_a_shorter_ranking_keeps_the_best(spark):
    docs, items = made_up_rows()
    assert {tuple(r) for r in lexical_search.search(*as_tables(spark, docs, items), top=3).collect()} == ranked(docs, items, 3)


def test_without_documents_or_terms_nothing_is_found(spark):
    docs, items = made_up_rows()
    full_docs, full_items = as_tables(spark, docs, items)
    none = spark.createDataFrame([(1, None), (2, "...")], "item_id long, text string")
    for found in (lexical_search.search(full_docs.limit(0), full_items), lexical_search.search(full_docs, full_items.limit(0)),
                  lexical_search.search(full_docs, none)):
        assert found.count() == 0 and found.columns == ["item_id", "rank", "doc_id", "score"]


def test_every_benchmark_item_is_ranked_over_whole_documents(spark, small_dir):
    docs, items = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    want = ranked([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert {tuple(r) for r in lexical_search.ranked_documents(spark, small_dir).collect()} == want
