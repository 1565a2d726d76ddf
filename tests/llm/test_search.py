import math
import random
import re
from collections import Counter

import numpy as np

from gridledger.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, top=10):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [b for _, b in bags if b]
    n_docs, length = len(held), sum(sum(b.values()) for b in held)
    df = Counter(t for b in held for t in b)
    out = []
    for item_id, text in set(items):
        scores = []
        for doc_id, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in set(terms(text)) if t in bag)
            scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, i + 1, None if unnamed else doc, -score)
                for i, (score, unnamed, doc) in enumerate(sorted(scores)[:top]) if score < 0]
    return Counter(out)


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "CELLS", 3000)
    rng = random.Random(2)
    words = [f"{rng.choice('aébc')}{i}" for i in range(60)]
    docs = [(i, " ".join(rng.choice(words) + rng.choice(["", ",", "."]) for _ in range(rng.randrange(1, 60))).title())
            for i in range(300)]
    docs += [(i + 1000, docs[i][1]) for i in range(30)]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 40)))) for i in range(25)] + [(99, "nowhere")]
    tables = (spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
              spark.createDataFrame(items, "item_id long, text string"))
    assert Counter(map(tuple, search.rank_documents(*tables).collect())) == brute(docs, items)
    monkeypatch.setattr(search, "BLOCK_TERMS", 200)
    assert Counter(map(tuple, search.rank_documents(*tables, top=3).collect())) == brute(docs, items, 3)


def test_shared_sums_are_whole_and_fewer():
    rng = np.random.default_rng(4)
    items = [np.unique(rng.zipf(1.3, 60) % 200) for _ in range(40)] + [np.arange(9), np.arange(9), np.zeros(0, np.int64)]
    sums, own = search.shared_sums(items, 200)
    assert all(part < at for at, s in enumerate(sums) for part in s.parts)
    table = rng.integers(0, 10 ** 12, (200, 5))
    assert (search.add_up(sums, table)[own] == np.stack([table[i].sum(0) for i in items])).all()
    assert sum(len(s.terms) + len(s.parts) for s in sums) < 0.8 * sum(map(len, items))
