"""The report against a brute-force version of its rules, on random small
made-up tables with collisions, NULLs and repeats."""

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.plans.build import ReportBuild
from tests.helpers import make_sources, norm

W = datetime(2024, 1, 1)
DATES = [datetime(2024, 1, 1), datetime(2024, 1, 2), None]

tenants = st.sampled_from(["T1", "T2"])
files = st.lists(st.tuples(tenants, st.integers(1, 6), st.sampled_from(["A", "a", "A ", "", "B", None]),
                           st.sampled_from(DATES), st.sampled_from(["Open", "Closed", None]),
                           st.sampled_from([1, 2, 9, None]), st.sampled_from([1, 1, 0, None])),
                 max_size=12, unique_by=lambda r: (r[0], r[1]))
applicants = st.lists(st.tuples(tenants, st.integers(1, 6)), max_size=12)
metadata = st.lists(st.tuples(tenants, st.integers(1, 6), st.sampled_from(["G", "g", "H", None]),
                              st.sampled_from(["x", "X", "x ", "y", None]),
                              st.sampled_from([None, "", "1", "b", "007"]),
                              st.sampled_from([1, 1, 0, None])), max_size=30)
CLASSES = [("T1", 1, "N"), ("T1", 2, None), ("T2", 1, "S"), ("T2", 2, "N")]


def brute_report(case_file, applicant, file_metadata):
    names = {(t, i): n for t, i, n in CLASSES}
    facts = []
    for t, i, code, date, status, cid, active in case_file:
        if active != 1 or (t, cid) not in names:
            continue
        for _ in [a for a in applicant if a[0] == t and a[1] == i]:
            for mt, mf, g, v, value, seq, act in file_metadata:
                if mt == t and mf == i and act == 1:
                    facts.append((t, names[(t, cid)], code, date, status, g, v, value, seq))
    ok = [f for f in facts if None not in (f[1], f[2], f[3], f[4], f[5], f[6])]
    catalog = {}
    for t in {f[0] for f in ok}:
        attrs = sorted({(f[5], f[6]) for f in ok if f[0] == t})
        catalog[t] = {a: n for n, a in enumerate(attrs, start=1)}
    layout = {(f[0], f[1], f[2], f[3], f[4]) for f in ok}
    first = {}
    for t, p, c, d, s in layout:
        key = (d, p, s)
        if (t, c) not in first or key < first[(t, c)]:
            first[(t, c)] = key
    cells = {}
    for t, p, c, d, s, g, v, value, seq in ok:
        target = min(n for (gg, vv), n in catalog[t].items() if vv == v)
        cand = (seq, "" if value is None else value)
        if cells.get((t, c, target), (-1, "")) < cand:
            cells[(t, c, target)] = cand
    out = {}
    for t, p, c, d, s in layout:
        n = len(catalog[t])
        shown = first[(t, c)] == (d, p, s)
        row = tuple(cells.get((t, c, k), (0, ""))[1] if shown else "" for k in range(1, n + 1))
        out[(t, p, c, d, s, row)] = out.get((t, p, c, d, s, row), 0) + 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(files, applicants, metadata)
def test_report_matches_brute_force(spark, case_file, applicant, file_metadata):
    meta = [r[:5] + (r[5], seq, W) for seq, r in enumerate(file_metadata, start=1)]
    apps = [(t, f, "n", "f", "m", "e", "p") for t, f in applicant]
    files_rows = [(t, i, c, d, s, None, cid, a) for t, i, c, d, s, cid, a in case_file]
    sources = make_sources(spark, CLASSES, files_rows, apps, meta)
    got = {}
    for r in ReportBuild(sources).report.collect():
        key = (r.tenant, r.pais, r.code, r.creation_date, r.status, tuple(r.cells))
        got[key] = got.get(key, 0) + 1
    expected = brute_report([(t, i, c, d, s, cid, a) for t, i, c, d, s, _, cid, a in files_rows],
                            applicant, [(t, f, g, v, val, seq, act) for t, f, g, v, val, act, seq, _ in meta])
    assert {norm(k): v for k, v in got.items()} == {norm(k): v for k, v in expected.items()}


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(files, applicants, metadata)
def test_report_ignores_order_partitions_and_repeated_applicants(spark, case_file, applicant,
                                                                 file_metadata):
    meta = [r + (seq, W) for seq, r in enumerate(file_metadata, start=1)]
    apps = [(t, f, "n", "f", "m", "e", "p") for t, f in applicant]
    files_rows = [(t, i, c, d, s, None, cid, a) for t, i, c, d, s, cid, a in case_file]
    base = ReportBuild(make_sources(spark, CLASSES, files_rows, apps, meta)).report
    shuffled = make_sources(spark, CLASSES[::-1], files_rows[::-1], apps[::-1] + apps, meta[::-1])
    shuffled = shuffled.with_tables(file_metadata=shuffled.file_metadata.repartition(5))
    other = ReportBuild(shuffled).report
    assert sorted(map(norm, map(tuple, base.collect()))) == sorted(map(norm, map(tuple, other.collect())))
