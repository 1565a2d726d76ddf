from collections import Counter, defaultdict

from gridledger.llm import line_dedup

STRIP = " \t\n\x0b\f\r"


def brute(rows):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(STRIP))
    order = line_dedup.LAST_DOC
    holders = defaultdict(set)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            holders[key(line)].add(order if r[0] is None else r[0])
    out = []
    for r in rows:
        me, lines = order if r[0] is None else r[0], (r[1] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == me]
        out.append((r[0], "\n".join(kept), len(lines), len(lines) - len(kept)))
    return Counter(out)


def test_runs_are_compacted_by_level(spark):
    runs = line_dedup.LineRuns(spark, buckets=2, fanout=3)
    for batch in range(7):
        runs.add(spark.createDataFrame([(batch, 0, batch), (0, 0, batch)], "a long, b long, owner long"))
    assert [len(names) for names in runs.levels] == [1, 2]
    assert sorted(tuple(r) for r in runs.owners().collect()) == [(i, 0, i) for i in range(7)]
    # A merged run is one file a bucket, too.
    assert all(len(run.inputFiles()) <= 2 for run in runs.runs())
    runs.close()
