"""Queries over the stage, checked against a plain-Python reading of the files."""

import datetime as dt
import json
import os

import pytest

from gridledger.plans import incremental, jobs
from stage_model import NAME, canonical, documents, records, stage_frame, typed
from helpers import duck_rows, spark_rows, table


@pytest.fixture(scope="module")
def stage_pd(small_dir):
    return table(os.path.join(small_dir, "landed_pages.parquet"))


@pytest.fixture(scope="module")
def recs(stage_pd):
    return stage_frame(stage_pd)


def test_record_lineage(spark, small_dir, recs):
    got = spark_rows(jobs.record_lineage(spark, small_dir))
    cols = ["file_name", "doc_index", "record_index", "run_ts", "period", "fuel_type_code",
            "fuel_type_name", "respondent_code", "respondent_name", "timezone",
            "timezone_description", "amount_generated", "units"]
    assert got == duck_rows(f"SELECT {', '.join(cols)} FROM recs", recs=recs)


def test_stage_monthly_generation_and_order(spark, small_dir, recs):
    df = jobs.stage_monthly_generation(spark, small_dir)
    expected = duck_rows("""
        SELECT CAST(date_trunc('month', period) AS DATE), fuel_type_code, fuel_type_name,
               respondent_code, respondent_name, units, CAST(sum(amount_generated) AS BIGINT)
        FROM recs GROUP BY ALL""", recs=recs)
    rows = df.collect()
    assert sorted((tuple(r) for r in rows), key=repr) == expected
    keys = [(r.month is None, r.month, r.amount_generated is not None,
             -(r.amount_generated or 0)) for r in rows]
    assert keys == sorted(keys)


def test_read_stage_documents(spark, small_dir, stage_pd):
    # JSON texts are compared as parsed values (70365.0 equals 70365).
    got = {(r.file_name, r.doc_index): json.loads(r.json_data)
           for r in jobs.read_stage_documents(spark, small_dir).collect()}
    exp = {(p.rsplit("/", 1)[-1], i): d
           for p, c in zip(stage_pd.path, stage_pd.content) for i, d in enumerate(documents(c))}
    assert got == exp


def test_validate_stage_files(spark, small_dir, stage_pd):
    from stage_model import top_documents
    from decimal import Decimal

    def total(doc):
        try:
            t = doc["response"]["total"]
        except (KeyError, TypeError):
            return None
        try:
            d = Decimal(t.strip()) if isinstance(t, str) else Decimal(repr(t)) if isinstance(t, float) else Decimal(t)
        except Exception:
            return None
        return int(d) if d == d.to_integral_value() else None

    exp = []
    for path, content in zip(stage_pd.path, stage_pd.content):
        tops = top_documents(content)
        docs = documents(content)
        shape = "multi" if len(tops) > 1 else "array" if isinstance(tops[0], list) else "object"
        n = sum(len(records(d)) for d in docs)
        declared = total(docs[0]) if docs else None
        ok = all(total(d) is not None for d in docs)
        exp.append((path, shape, len(docs), n, declared, ok,
                    None if declared is None else n < declared))
    assert spark_rows(jobs.validate_stage_files(spark, small_dir)) == sorted(exp, key=repr)


def test_run_completeness_and_progress(spark, small_dir, stage_pd):
    files, runs = [], {}
    for path, content in zip(stage_pd.path, stage_pd.content):
        docs, name = documents(content), path.rsplit("/", 1)[-1]
        if not (found := NAME.match(name)):
            continue
        run_ts = dt.datetime(*map(int, found.groups()[:6]))
        first = docs[0] if docs else {}
        n = sum(len(records(d)) for d in docs)
        total = first.get("response", {}).get("total")
        total = int(total) if str(total).strip().isdigit() else None
        length = int(first.get("request", {}).get("params", {}).get("length") or 5000)
        progress = None if total is None else min(length * (int(found[7]) + 1), total)
        files.append((path.removeprefix("stage/"), run_ts, int(found[7]), total, length, progress, n))
        runs.setdefault(run_ts, []).append((n, total))
    assert spark_rows(jobs.load_progress(spark, small_dir)) == sorted(files, key=repr)
    expected = []
    for run_ts, pages in runs.items():
        n, total = sum(p[0] for p in pages), max((p[1] for p in pages if p[1] is not None), default=None)
        expected.append((run_ts, len(pages), n, total, None if total is None else total - n,
                         None if total is None else total == n))
    assert spark_rows(jobs.run_completeness(spark, small_dir)) == sorted(expected, key=repr)


def test_duplicate_and_latest(spark, small_dir, recs):
    keyed = recs.dropna(subset=["period", "respondent_code", "fuel_type_code", "timezone"])
    exp = duck_rows("""
        SELECT period, respondent_code, fuel_type_code, timezone,
               CAST(count(DISTINCT file_name) AS INT), CAST(count(DISTINCT run_ts) AS INT),
               CAST(count(*) AS INT), CAST(count(DISTINCT amount_generated) AS INT),
               min(amount_generated), max(amount_generated)
        FROM keyed GROUP BY ALL HAVING count(DISTINCT file_name) >= 2""", keyed=keyed)
    assert spark_rows(jobs.duplicate_extraction_report(spark, small_dir)) == exp
    win = keyed.dropna(subset=["run_ts"])
    latest = duck_rows("""
        SELECT period, respondent_code, fuel_type_code, timezone, fuel_type_name, respondent_name,
               timezone_description, amount_generated, units, run_ts
        FROM win QUALIFY row_number() OVER (PARTITION BY period, respondent_code, fuel_type_code, timezone
                                            ORDER BY run_ts DESC, page DESC, doc_index DESC, record_index DESC) = 1""",
        win=win)
    got = spark_rows(incremental.latest_extraction_upsert(spark, small_dir))
    assert got == latest
    streamed = spark_rows(incremental.streaming_latest_value_upsert(spark, small_dir))
    assert streamed == got


def test_late_arriving(spark, small_dir, recs):
    r = recs.dropna(subset=["period", "run_ts"])
    exp = duck_rows("""
        WITH l AS (SELECT *, CAST(run_ts AS DATE) - period AS lag FROM r)
        SELECT CAST(date_trunc('month', period) AS DATE), count(*), CAST(max(lag) AS INT),
               count(DISTINCT file_name)
        FROM l WHERE lag > 7 GROUP BY ALL""", r=r)
    assert spark_rows(jobs.late_arriving_records(spark, small_dir)) == exp


def test_ingest_loads_only_new_names(spark, small_dir, stage_pd):
    raw = table(os.path.join(small_dir, "raw_docs.parquet"))
    loaded = set(raw.file_name)
    exp = sorted(((p.rsplit("/", 1)[-1], d) for p, c in zip(stage_pd.path, stage_pd.content)
                  if p.rsplit("/", 1)[-1] not in loaded for d in documents(c)),
                 key=lambda x: (x[0], canonical(x[1])))
    got = sorted(((r.file_name, json.loads(r.json_data))
                  for r in incremental.ingest_new_stage_files(spark, small_dir).collect()),
                 key=lambda x: (x[0], canonical(x[1])))
    assert [g[0] for g in got] == [e[0] for e in exp]
    assert all(g[1] == e[1] for g, e in zip(got, exp))


def test_daily_load_and_refresh(spark, small_dir, stage_pd):
    raw = table(os.path.join(small_dir, "raw_docs.parquet"))
    facts = table(os.path.join(small_dir, "generation_facts.parquet"))
    loaded = set(raw.file_name)
    new_stage = stage_pd[~stage_pd.path.str.rsplit("/", n=1).str[-1].isin(loaded)]
    new_recs = stage_frame(new_stage)
    raw_recs = []
    for text in raw.json_data:
        for rec in records(json.loads(text)):
            raw_recs.append(typed(rec))
    import pandas as pd
    raw_frame = pd.DataFrame(raw_recs)
    cols = ", ".join(["period", "fuel_type_code", "fuel_type_name", "respondent_code",
                      "respondent_name", "timezone", "timezone_description",
                      "amount_generated", "units"])
    exp = duck_rows(f"""
        WITH a AS (SELECT {cols} FROM facts UNION ALL SELECT {cols} FROM new_recs
                   UNION ALL SELECT {cols} FROM raw_frame)
        SELECT CAST(date_trunc('month', period) AS DATE), fuel_type_code, fuel_type_name,
               respondent_code, respondent_name, units, CAST(sum(amount_generated) AS BIGINT)
        FROM a GROUP BY ALL""", facts=facts, new_recs=new_recs, raw_frame=raw_frame)
    assert spark_rows(incremental.daily_load_and_refresh(spark, small_dir)) == exp


def test_file_arrival_windows(spark, small_dir, stage_pd):
    import pandas as pd
    frame = pd.DataFrame({
        "hour": stage_pd.modified_at.dt.tz_convert("UTC").dt.floor("h").dt.tz_localize(None),
        "bytes": stage_pd.content.map(lambda c: len(c.encode("utf-8"))),
        "records": stage_pd.content.map(lambda c: sum(len(records(d)) for d in documents(c)))})
    exp = duck_rows("""SELECT hour, hour + INTERVAL 1 HOUR, count(*), sum(bytes), sum(records)
                       FROM frame GROUP BY hour""", frame=frame)
    assert spark_rows(incremental.file_arrival_windows(spark, small_dir)) == exp


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rewritten_after_load(spark, data_root, name):
    folder = os.path.join(data_root, name)
    st = table(os.path.join(folder, "landed_pages.parquet"))
    raw = table(os.path.join(folder, "raw_docs.parquet"))
    staged = {p.rsplit("/", 1)[-1]: documents(c) for p, c in zip(st.path, st.content)}
    loaded = {}
    for n, text in zip(raw.file_name, raw.json_data):
        loaded.setdefault(n, []).append(json.loads(text))

    def same_sets(a, b):
        return all(x in b for x in a) and all(x in a for x in b)

    exp = {n for n in set(staged) & set(loaded) if not same_sets(staged[n], loaded[n])}
    got = {r.file_name for r in jobs.rewritten_after_load(spark, folder).collect()}
    assert got == exp


def test_request_coverage(spark, small_dir, recs):
    reqs = table(os.path.join(small_dir, "fetch_requests.parquet"))
    exp = []
    for rid, run_ts, start, end, resp in zip(reqs.request_id, reqs.run_ts, reqs.start_day,
                                             reqs.end_day, reqs.respondents):
        import datetime as dt
        s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
        mine = recs[recs.run_ts == run_ts]
        listed = set(resp)
        inside = [(p, r) for p, r in zip(mine.period, mine.respondent_code)
                  if p is not None and r is not None and s <= p <= e and r in listed]
        exp.append((int(rid), max(0, (e - s).days + 1), len({p for p, _ in inside}),
                    len(mine), len(mine) - len(inside)))
    got = sorted(tuple(r) for r in jobs.request_coverage(spark, small_dir).collect())
    assert got == sorted(exp)


def test_value_revisions(spark, small_dir, recs):
    keyed = recs.dropna(subset=["period", "respondent_code", "fuel_type_code", "timezone", "run_ts"])
    per_run = {}
    for row in keyed.itertuples():
        key = (row.period, row.respondent_code, row.fuel_type_code, row.timezone)
        order = (row.page, row.doc_index, row.record_index)
        slot = per_run.setdefault(key, {})
        ts = row.run_ts.to_pydatetime()
        if ts not in slot or order > slot[ts][0]:
            amt = None if row.amount_generated != row.amount_generated else int(row.amount_generated)
            slot[ts] = (order, amt)
    exp = []
    for key, runs in per_run.items():
        seq = sorted(runs.items())
        for (pts, (_, pamt)), (ts, (_, amt)) in zip(seq, seq[1:]):
            if amt != pamt:
                exp.append((*key, ts, amt, pts, pamt))
    got = [tuple(None if v != v else v for v in r) for r in jobs.value_revisions(spark, small_dir).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)
