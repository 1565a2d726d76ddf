import random
from collections import Counter

from gridledger.llm import passages

SPACE = " \t\n\x0b\f\r"


def words(text):
    for c in SPACE:
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]


def brute(rows, place):
    """Compare all windows; ``place`` gives the order of documents."""
    first = {}
    for r in sorted(rows, key=place):
        w = words(r[1])
        for at in range(len(w) - 19):
            first.setdefault(tuple(w[at:at + 20]), (place(r), at))
    out = []
    for r in rows:
        w = words(r[1])
        gone = {at + j for at in range(len(w) - 19) if first[tuple(w[at:at + 20])] != (place(r), at) for j in range(20)}
        out.append((r[0], " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return Counter(out)


def test_matches_brute_force_on_shifted_passages(spark):
    rng = random.Random(3)
    shared = [[rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(n)] for n in (19, 20, 21, 45, 70)]
    rows = []
    for i in range(60):
        text = []
        for _ in range(rng.randrange(4)):
            text += [f"w{rng.randrange(10 ** 9)}" for _ in range(rng.randrange(25))] + rng.choice(shared)
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(text)))
    rows += [(60, "x " * 50), (61, "x " * 19), (62, rows[7][1]), (63, rows[7][1]), (None, rows[7][1]),
             (None, "of no id " * 7 + rows[8][1])]
    out = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))
    assert Counter(tuple(r) for r in out.collect()) == brute(rows, lambda r: (r[0] is None, r[0]))
