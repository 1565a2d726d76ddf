import math
import random
import re
from collections import Counter

from gridledger.llm import divergence


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(grams)
    repeated = {i + j for i, g in enumerate(grams) if often[g] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def judged(docs):
    common = divergence.common_words(docs)
    return divergence.judge(divergence.measure(docs, common), common)


def plain_words(text):
    return [w.lower().strip(".,;:?!") for w in re.findall(r"[^\x20\x09-\x0D]+", text)]


def class_counts(text):
    kinds = ["[a-z]", "[A-Z]", r"[^\x00-\x7F]", "[0-9]", r"[\x20\x09-\x0D]", r"[.,;:?'\"()-]"]
    counts = [len(re.findall(k, text)) for k in kinds]
    return [*counts, len(text) - sum(counts)]


def distance(a, b):
    if not sum(a):
        return 1
    total = 0
    for x, y in zip(a, b, strict=True):
        p, q = x / sum(a), y / sum(b)
        total += (p * math.log2(2 * p / (p + q)) if p else 0) + (q * math.log2(2 * q / (p + q)) if q else 0)
    return math.sqrt(max(total / 2, 0))


def test_distances_match_brute_force(spark):
    rng = random.Random(5)
    # Made-up languages: frequent short words of their own between random ones.
    own = {"xa": ["ka", "lo", "Über", "ne"], "xb": ["tik", "ka", "ro,"]}
    rows = [(i, lang, " ".join(rng.choice(own[lang]) if rng.random() < 0.5 else "".join(rng.choices("aeinEST9(", k=5))
                               for _ in range(rng.randrange(1, 200))))
            for i, lang in enumerate(["xa", "xb"] * 15)] + [(90, None, "| | | ka !"), (91, "xa", None), (92, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    common = divergence.common_words(docs)
    texts = {lang: [r[2] or "" for r in rows if r[1] == lang] for lang in own}
    often = {lang: Counter(w for t in texts[lang] for w in plain_words(t) if re.search(r"[^\W\d_]", w)) for lang in own}
    assert common == {lang: [w for w, _ in sorted(often[lang].items(), key=lambda x: (-x[1], x[0]))[:14]] for lang in own}

    def word_counts(text, lang):
        words = plain_words(text)
        counts = [words.count(w) for w in common[lang]]
        return [*counts, len(words) - sum(counts)]

    expected = {doc_id: min((distance(word_counts(text or "", lang), word_counts(" ".join(texts[lang]), lang)),
                             distance(class_counts(text or ""), [sum(c) for c in zip(*map(class_counts, texts[lang]))]))
                            for lang in own) for doc_id, _, text in rows}
    for r in judged(docs).collect():
        assert math.isclose(r.word_distance, expected[r.doc_id][0], abs_tol=1e-6), r
        assert math.isclose(r.class_distance, expected[r.doc_id][1], abs_tol=1e-6), r


def test_distance_separates_prose_from_noise(spark):
    rng = random.Random(3)
    common = "the of and to in a is that for it as was with on".split()

    def prose():
        return " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("aeinorst", k=6))
                        for _ in range(150))

    texts = [*[prose() for _ in range(20)], re.sub(r"(\w+)", r"\1###", prose()), prose().upper(),
             " ".join("".join(rng.choices("aeinorst", k=6)) for _ in range(150))]
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    kept = {r.doc_id: r.kept for r in judged(docs).collect()}
    assert [i for i, k in sorted(kept.items()) if not k] == [20, 21, 22]
