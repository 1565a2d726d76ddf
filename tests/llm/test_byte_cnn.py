import random

import numpy as np

from gridledger.llm import byte_cnn

SYLLABLES = {"xa": ["tion", "the", "ing", "wh"], "xb": ["schl", "ung", "ü", "keit"], "xc": ["eau", "é", "oi", "que"]}


def texts(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        lang = sorted(SYLLABLES)[i % 3]
        yield lang, " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.choice([3, 20, 200])))


def test_held_out_texts_are_named(spark):
    rows = [(i, text, lang) for i, (lang, text) in enumerate(texts(600, 1))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = byte_cnn.fit(docs.where("doc_id < 450"))
    out = byte_cnn.predict(docs.where("doc_id >= 450"), net).collect()
    assert sum(r.lang_pred == r.lang for r in out) >= 0.97 * len(out)
    assert all(0 <= r.score <= 1 for r in out)


def test_pair_tables_give_the_same_responses():
    _, text = next(texts(1, 2))
    net = byte_cnn.train([text] * 4, ["a", "b", "a", "b"], epochs=1)
    raw = np.frombuffer((text * 9).encode(), np.uint8)
    ends = np.array([0, 5, 5, len(raw)])
    codes, owner = next(byte_cnn.windows(raw, ends))
    assert [len(c) for c, _ in byte_cnn.windows(raw, ends, 2)][0] == 2
    assert list(np.unique(owner)) == [0, 2]
    assert np.allclose(net.pool(codes), net.respond(codes)[0], atol=1e-4)
