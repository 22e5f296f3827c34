"""Operators against brute-force Python answers on generated inputs, including
nulls, NaN, ties and repeated rows.  The rows are made up for the tests."""

import datetime
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesflow.operators.aggregate import monthly_series
from salesflow.operators.clean import keep_first, latest_version
from salesflow.operators.ordinal import with_ordinal

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

amounts = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-2.5, 0.0, 1.25, 3.0, 7.5]))
files = st.sampled_from(["f0", "f1", "f2"])
ids = st.sampled_from(["a", "b", "c", "d"])


def _amount_key(v):
    if v is None:
        return (2, 0.0)
    if math.isnan(v):
        return (1, 0.0)
    return (0, v)


@SETTINGS
@given(st.lists(st.tuples(ids, files, amounts, st.integers(0, 3)), min_size=1, max_size=30))
def test_latest_version_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "id string, file string, amount float, q int")
    got = {r.id: (r.file, r.amount, r.q) for r in latest_version(df, "id", "file", "amount").collect()}
    for key in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == key]
        newest = max(r[1] for r in mine)
        best = min((r for r in mine if r[1] == newest), key=lambda r: (_amount_key(r[2]), -r[3]))
        g = got[key]
        assert g[0] == best[1] and g[2] == best[3]
        assert _amount_key(g[1]) == _amount_key(best[2])
    assert len(got) == len({r[0] for r in rows})


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.sampled_from(["x", "y", "X", "x "]), st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=30))
def test_keep_first_matches_brute_force(spark, rows):
    numbered = [(i, shop, label, units) for i, (shop, label, units) in enumerate(rows)]
    df = spark.createDataFrame(numbered, "report_id bigint, shop int, label string, units int")
    got = sorted(tuple(r) for r in keep_first(df, ["shop", "label"], ["report_id"]).collect())
    firsts = {}
    for row in numbered:
        firsts.setdefault((row[1], row[2]), row)
    assert got == sorted(firsts.values())


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.integers(-50, 50)), min_size=1, max_size=60, unique=True),
    st.integers(1, 7),
)
def test_ordinal_matches_sorted_position(spark, rows, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        df = spark.createDataFrame(rows, "g string, v int")
        got = {(r.g, r.v): r.pos for r in with_ordinal(df, [F.col("v").desc()], "pos", group="g").collect()}
        flat = {r.v: r.n for r in with_ordinal(df.select("g", "v").distinct(), [F.col("v").asc(), F.col("g").asc()], "n", start=0).collect()
                if r.g == rows[0][0]}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for g in {r[0] for r in rows}:
        ordered = sorted((v for gg, v in rows if gg == g), reverse=True)
        assert [got[(g, v)] for v in ordered] == list(range(1, len(ordered) + 1))
    everything = sorted(rows, key=lambda r: (r[1], r[0]))
    expected = {v: i for i, (gg, v) in enumerate(everything) if gg == rows[0][0]}
    assert flat == expected


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.dates(datetime.date(2019, 11, 1), datetime.date(2021, 3, 31))), st.integers(0, 5)), min_size=1, max_size=30))
def test_monthly_series_matches_brute_force(spark, rows):
    data = [(datetime.datetime(d.year, d.month, d.day) if d else None, q) for d, q in rows]
    df = spark.createDataFrame(data, "ts timestamp_ntz, q bigint")
    got = {r.month_end: r.q for r in monthly_series(df, "ts", {"q": F.sum("q")}).collect()}
    dated = [(d, q) for d, q in rows if d is not None]
    if not dated:
        assert got == {}
        return
    months = {}
    for d, q in dated:
        months[(d.year, d.month)] = months.get((d.year, d.month), 0) + q
    lo, hi = min(months), max(months)
    expected = {}
    y, m = lo
    while (y, m) <= hi:
        nxt = datetime.date(y + (m == 12), m % 12 + 1, 1)
        expected[nxt - datetime.timedelta(days=1)] = months.get((y, m), 0)
        y, m = nxt.year, nxt.month
    assert got == expected


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 40)), min_size=1, max_size=60), st.integers(1, 6))
def test_running_max_matches_brute_force(spark, values, partitions):
    from salesflow.operators.ordinal import with_running_max

    rows = [((i * 7919) % 100003, v) for i, v in enumerate(values)]
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = {r.id: r.seen for r in with_running_max(spark.createDataFrame(rows, "id bigint, v int"), "id", "v", "seen").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    ordered = sorted(rows)
    for i, (rid, _) in enumerate(ordered):
        before = [v for _, v in ordered[:i] if v is not None]
        assert got[rid] == (max(before) if before else None)
