import random
import re
from collections import Counter

from pyspark.sql import functions as F

from gridledger.llm import minhash
from gridledger.llm.common import LOWER, UPPER


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans(UPPER, LOWER)))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute(rows):
    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {}
    for r, row in zip(root, rows, strict=True):
        if row[0] is not None:
            least[r] = min(least.get(r, row[0]), row[0])
    return Counter((row[0], len(s), least.get(r) if s else row[0]) for row, s, r in zip(rows, sets, root, strict=True))


def near_copies():
    """Chains and clouds of texts that differ in a few words, some of them just below the threshold."""
    rng, rows = random.Random(8), []
    for group in range(12):
        words = [f"w{group}x{rng.randrange(400)}" for _ in range(rng.choice([12, 60, 150]))]
        for _ in range(12):
            text = list(words)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = f"new{rng.randrange(10**6)}"
            rows.append(" ".join(text))
            words = text if group % 2 else words
    rng.shuffle(rows)
    return [(i, t) for i, t in enumerate(rows)]


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcde")
    rows = [(None, a), (None, a), (None, a + " more"), (None, b), (None, c), (7, c), (5, d), (5, e), (5, e), (6, e),
            (None, None), (None, None), (None, " "), (8, ""), (9, "")]
    kept = minhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = Counter((r.doc_id, r.text) for r in kept)
    firsts = [t for t in (a, a + " more") if got[None, t]]
    assert len(firsts) == 1
    assert got == Counter([(None, firsts[0]), (None, b), (7, c), (5, d), (5, e), (None, None), (None, " "), (8, ""), (9, "")])


def test_stars_reach_the_least_node_of_a_chain(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (103, 101), (7, 7)]
    got = dict(tuple(r) for r in minhash.components(spark.createDataFrame(chain, "u long, v long")).collect())
    assert got == {i: 1 for i in range(2, 61)} | {101: 100, 103: 100}


def test_far_copies_of_one_text_are_not_compared_with_each_other(spark):
    rng, original = random.Random(3), [f"w{i}" for i in range(150)]
    rows = []
    for node in range(80):
        copy = list(original)
        for at in rng.sample(range(5, 150, 10), 8):
            copy[at] = f"new{node}x{at}"
        rows.append((node, " ".join(copy)))
    fronts = minhash._fronts(spark.createDataFrame(rows, "node long, text string"))
    assert minhash._apart(fronts.withColumn("root", F.col("node"))).count() == 0
