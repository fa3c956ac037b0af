"""Properties checked on random inputs: exact half-up ratios agree with
Python's decimal rounding, and the previous row found across range
partitions agrees with a lag window, whatever the keys and partition count."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from dbfleet.functions.exprs import half_up
from dbfleet.functions.ordering import previous_in_order

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

big = st.integers(min_value=-(10**15), max_value=10**15)


@SLOW
@given(pairs=st.lists(st.tuples(big, big), min_size=1, max_size=40), scale=st.integers(min_value=0, max_value=4))
def test_half_up_agrees_with_decimal_rounding(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = [r[0] for r in df.select(half_up("a", "b", scale, 38)).collect()]
    q = Decimal(1).scaleb(-scale)
    want = [None if b == 0 else (Decimal(a) / Decimal(b)).quantize(q, rounding=ROUND_HALF_UP) for a, b in pairs]
    assert got == want


@SLOW
@given(keys=st.lists(st.sampled_from(["a", "b", "c", "hot", "hot", "hot"]), min_size=1, max_size=120),
       partitions=st.integers(min_value=1, max_value=12))
def test_previous_in_order_agrees_with_lag(spark, keys, partitions):
    rows = [(k, i, i * 3 % 17) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "key string, seq bigint, v bigint")
    got = previous_in_order(df, ["key"], ["seq"], ["v"], partitions=partitions)
    want = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("key").orderBy("seq")))
    cols = ["key", "seq", "v", "prev_v"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == \
        sorted(tuple(r) for r in want.select(*cols).collect())
