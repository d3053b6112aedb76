"""Generated inputs: operators against brute-force Python versions on random small tables."""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from lapsekit.operators.ranking import with_global_rank

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.integers(0, 4))
texts = st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", "a "]))


@SETTINGS
@given(st.lists(st.tuples(keys, texts), min_size=1, max_size=40), st.integers(1, 5))
def test_rank_equals_row_number(spark, rows, parts):
    df = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(rows)], "id long, k int, t string").repartition(parts)
    ranked = with_global_rank(df, ["k", "t", "id"], name="r")
    ref = df.withColumn("rn", F.row_number().over(Window.orderBy("k", "t", "id")))
    assert ranked.join(ref, "id").where(F.col("r") != F.col("rn")).count() == 0


projects = st.sampled_from(["P1", "P2", "p1", "P3"])
