"""Property tests: the order-day rule, rep facts and the gate against plain Python."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesledger import schemas
from salesledger.functions.dates import with_order_day
from salesledger.operators import quality
from tests.test_change_state import _python_day

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

digits = st.text("0123456789", min_size=1, max_size=4)
date_like = st.builds(lambda y, m, d, sep, t: f"{y}-{m}-{d}{sep}{t}",
                      digits, digits, digits, st.sampled_from(["", " ", "T", "  "]),
                      st.sampled_from(["", "00:00:00", "23:59:59", "24:00:00", "9:00:00", "Z"]))
texts = st.one_of(st.none(), date_like, st.text(max_size=12))
amounts = st.one_of(st.none(), st.just(float("nan")), st.just(-0.01), st.just(0.0),
                    st.floats(min_value=-1e3, max_value=1e7, allow_nan=False))
rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 6)),
                          st.sampled_from(["Ana", "ana", " Ana", None]),
                          st.sampled_from(["East", "east", "Éast", None]),
                          st.just("P"), amounts,
                          st.sampled_from(["2024-03-14", "2024-03-14 08:00:00", "2024-03-15",
                                           "bad", None])),
                max_size=25)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=40))
def test_order_day_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "order_date string")
    got = [r["order_day"] for r in with_order_day(df).collect()]
    assert got == [_python_day(v) for v in values]


def _clean(amount):
    return None if amount is None or math.isnan(amount) else amount


@SETTINGS
@given(rows)
def test_gate_matches_python(spark, data):
    verdict = quality.gate(spark.createDataFrame(data, schemas.SOURCE_ORDERS)).first()
    ids = [r[0] for r in data]
    null_amounts = sum(_clean(r[4]) is None for r in data)
    negative = sum(r[4] is not None and r[4] < 0 for r in data)
    duplicates = len(ids) - len(set(ids))
    passed = bool(data) and null_amounts == 0 and negative == 0 and duplicates == 0
    assert (verdict["row_count"], verdict["null_amounts"], verdict["negative_amounts"],
            verdict["duplicate_ids"], verdict["passed"]) == \
        (len(data), null_amounts, negative, duplicates, passed)
