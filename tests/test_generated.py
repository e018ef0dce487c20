"""Generated inputs checked against plain-Python models of the same rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from arlake.functions.columns import latest_per_key
from arlake.operators import application as app
from arlake.operators import maintain

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

stamps = st.datetimes(min_value=dt.datetime(2026, 1, 1), max_value=dt.datetime(2026, 1, 3))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 3), stamps),
                min_size=0, max_size=25)


@SETTINGS
@given(rows)
def test_latest_per_key_matches_model(spark, data):
    # Rows equal in key and stamp are made identical, as repeated pulls are.
    canon = {}
    for k, v, s in data:
        canon.setdefault((k, s), v)
    data = [(k, canon[(k, s)], s) for k, _, s in data]
    df = spark.createDataFrame(data, "k string, v int, ts timestamp_ntz")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "ts").collect())
    model = {}
    for k, v, s in data:
        if k not in model or s > model[k][2]:
            model[k] = (k, v, s)
    assert got == sorted(model.values())


keyed = st.dictionaries(st.sampled_from(list("pqrstu")),
                        st.tuples(st.integers(0, 9), st.one_of(st.none(), st.integers(0, 9))),
                        max_size=6)


@SETTINGS
@given(keyed, keyed)
def test_window_upsert_matches_model(spark, current, incoming):
    schema = "k string, fixed int, m int"
    cur = spark.createDataFrame([(k, f, m) for k, (f, m) in current.items()], schema)
    inc = spark.createDataFrame([(k, f, m) for k, (f, m) in incoming.items()], schema)
    got = sorted(tuple(r) for r in maintain.window_upsert(cur, inc, ["k"], ["m"]).collect())
    model = {k: (k, f, m) for k, (f, m) in current.items()}
    for k, (f, m) in incoming.items():
        model[k] = (k, model[k][1], m) if k in model else (k, f, m)
    assert got == sorted(model.values())


links = st.lists(st.tuples(st.sampled_from(["P1", "P2"]), st.sampled_from(["I1", "I2"]),
                           st.sampled_from(app.RULE_ORDER)), max_size=12)


@SETTINGS
@given(links)
def test_bridge_keeps_first_rule_per_pair(spark, data):
    def frame(rule):
        return spark.createDataFrame(
            [("A100", "1", 2026, p, 1, 2026, i, 1, "G", None, r) for p, i, r in data if r == rule],
            "company string, customer_id string, pay_year int, pay_doc string, pay_line int, "
            "inv_year int, inv_doc string, inv_line int, clearing_doc string, "
            "clearing_date date, rule string")
    out = app.bridge(*(frame(r) for r in app.RULE_ORDER)).collect()
    model = {}
    for p, i, r in data:
        if (p, i) not in model or app.RULE_ORDER.index(r) < app.RULE_ORDER.index(model[(p, i)]):
            model[(p, i)] = r
    assert sorted((r.pay_doc, r.inv_doc, r.rule) for r in out) == sorted(
        (p, i, r) for (p, i), r in model.items())
