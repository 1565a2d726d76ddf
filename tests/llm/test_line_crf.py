import itertools
import random

import numpy as np

from gridledger.llm import line_crf


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(0)
    counts, table = np.array([3, 0, 1, 5]), rng.normal(size=(9, 4))
    field = line_crf.Field(rng.normal(size=4), rng.normal(size=(2, 2)))
    good, moves = field.marginals(table, counts)
    want, start, want_moves = [], 0, np.zeros((2, 2))
    for n in counts[counts > 0]:
        e = table[start:start + n] @ field.weights
        ways = list(itertools.product((0, 1), repeat=int(n)))
        w = np.array([np.exp(sum(e[i] * (y - 0.5) for i, y in enumerate(way))
                             + sum(field.moves[a, b] for a, b in itertools.pairwise(way))) for way in ways])
        w /= w.sum()
        want += [sum(p for p, way in zip(w, ways, strict=True) if way[i]) for i in range(n)]
        for p, way in zip(w, ways, strict=True):
            for a, b in itertools.pairwise(way):
                want_moves[a, b] += p
        start += n
    assert np.allclose(good, want) and np.allclose(moves, want_moves)


def test_held_out_quality(spark):
    rng = random.Random(4)

    def line(good):
        words = ["".join(rng.choices("aeinorst", k=rng.randrange(2, 8))) for _ in range(8)]
        return " ".join(words) + "." if good else rng.choice([" | ".join(words), " ".join(words).upper() + "!!", "ab " * 9])

    rows = [(i, int(i % 4 > 0), "\n".join(line(i % 4 > 0 or rng.random() < 0.2) for _ in range(rng.randrange(1, 9))))
            for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, quality int, text string")
    field = line_crf.fit(frame.select("doc_id", "text"), frame.where("doc_id < 300"))
    out = line_crf.score(frame.where("doc_id >= 300"), field).collect()
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in out) >= 0.93 * len(out)
