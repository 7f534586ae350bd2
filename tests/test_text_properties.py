"""Text helpers agree with plain Python on generated strings."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions.text import strip_all, title_runs

NAME_CHARS = "abcxyzABCXYZéÉøØçÇ'- 2.日本"
SPACE_CHARS = " \t  \r\n"


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=NAME_CHARS, max_size=12), min_size=50, max_size=50))
def test_title_runs_matches_str_title(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.t for r in df.select(title_runs("w").alias("t")).collect()]
    assert got == [w.title() for w in words]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=SPACE_CHARS + "ab c", max_size=10), min_size=50, max_size=50))
def test_strip_all_matches_str_strip(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(strip_all(F.col("t")).alias("s")).collect()]
    assert got == [t.strip() for t in texts]
