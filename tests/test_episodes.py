"""Care episodes and readmission chains against brute force on real and hand-made rows."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir
from wardline.operators.cohort import is_admission
from wardline.operators.episodes import readmission_chains
from wardline.plans import jobs

DAY = dt.timedelta(days=1)


def _brute_chains(rows):
    """Union-find over next-readmission links, by direct search."""
    by_id = {r[0]: r for r in rows}
    parent = {r[0]: r[0] for r in rows}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for i, p, s, e in rows:
        if e is None:
            continue
        cands = [r for r in rows if r[1] == p and r[2] is not None and e < r[2] <= e + 30 * DAY]
        if cands:
            b = min(cands, key=lambda r: (r[2], r[0]))
            parent[find(i)] = find(b[0])
    groups = {}
    for i in by_id:
        groups.setdefault(find(i), []).append(by_id[i])
    out = {}
    for members in groups.values():
        ordered = sorted(members, key=lambda r: (r[2], r[0]))
        for pos, r in enumerate(ordered, 1):
            out[r[0]] = (ordered[0][0], len(members), pos)
    return out


def test_chains_match_brute_force_on_table(spark):
    got = jobs.run_readmission_chains(spark, data_dir("sf0.01")).collect()
    enc = jobs.run_raw_table_scan(spark, data_dir("sf0.01")).where(is_admission("ENCOUNTERCLASS"))
    rows = [(r["Id"], r["PATIENT"], r["START"], r["STOP"]) for r in enc.collect()]
    want = _brute_chains(rows)
    assert {r["encounter_id"]: (r["chain_id"], r["chain_length"], r["position"]) for r in got} == want


def test_chains_with_overlap_and_backwards_stays(spark):
    t = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("a1", "p", t, t + 9 * DAY),
        ("a2", "p", t + 4 * DAY, t + 5 * DAY),
        ("a3", "p", t + 20 * DAY, t + 21 * DAY),
        ("a4", "p", t + 39 * DAY, t + 40 * DAY),
        # Discharge recorded before admission: links may point backwards.
        ("b1", "q", t + 10 * DAY, t + 1 * DAY),
        ("b2", "q", t + 8 * DAY, t + 2 * DAY),
        ("c1", "r", t, None),
    ]
    df = spark.createDataFrame(rows, "Id string, PATIENT string, START timestamp, STOP timestamp")
    got = {r["encounter_id"]: (r["chain_id"], r["chain_length"], r["position"]) for r in readmission_chains(df).collect()}
    assert got == _brute_chains(rows)
