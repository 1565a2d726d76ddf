import re

from gridledger.llm import secrets

RULES = [("assign", r"(?ia)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
         ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16)]


def brute(text):
    spans = []
    for rank, (kind, pattern, group, least) in enumerate(RULES):
        spans += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, tmp_path):
    ledger = secrets.BlobLedger(spark, str(tmp_path / "ledger"))
    rows = spark.createDataFrame([("a", "token=aaaaaaaaaaaaaa"), ("b", "token=aaaaaaaaaaaaaa"), ("c", "none")],
                                 "path string, text string")  # invented values
    assert [len(r.spans) for r in ledger.scan(rows).orderBy("path").collect()] == [1, 1, 0]
    assert ledger.findings().count() == 2
    ledger.scan(rows.union(spark.createDataFrame([("d", "new")], rows.schema)))
    assert ledger.findings().count() == 3
    assert [len(r.spans) for r in ledger.scan(rows, secrets.RULES[1:], 2).orderBy("path").collect()] == [0, 0, 0]
    assert ledger.findings().count() == 5
