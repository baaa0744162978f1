"""Property tests: the Spark parser against a plain Python reading of the same rule."""

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from propensity.functions.parsing import parse_integer


def python_reading(text):
    """Independent statement of the rule: optional sign, digits with at most one point, ASCII spaces around."""
    if text is None:
        return None
    m = re.fullmatch(r" *([+-]?)([0-9]*)(?:\.([0-9]*))? *", text)
    if not m:
        return None
    sign, whole, frac = m.group(1), m.group(2), m.group(3)
    if whole == "" and not frac:
        return None
    value = int(sign + whole) if whole else 0
    return value if -(1 << 63) <= value < 1 << 63 else None


TEXT = st.text(alphabet=list("0123456789.+- \t,aO") + [" "], max_size=24)


@settings(max_examples=40, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_parse_integer_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "x string")
    got = [(r["x"], r["v"]) for r in df.select("x", parse_integer("x").alias("v")).collect()]
    for text, value in got:
        assert value == python_reading(text), repr(text)


def test_unfinished_batch_attempts_are_ignored(spark, scratch_dir):
    from propensity.streaming import jobs as sj

    root = os.path.join(scratch_dir, "sink")
    done = os.path.join(root, "batch_id=0", "attempt=a")
    spark.createDataFrame([(1,)], "x int").write.parquet(done)
    spark.createDataFrame([(1,)], "x int").write.parquet(os.path.join(root, "batch_id=0", "attempt=b"))
    # A crashed attempt: data files but no success marker.
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.createDataFrame([(2,)], "x int").write.parquet(os.path.join(root, "batch_id=1", "attempt=c"))
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert [r["x"] for r in sj.read_latest_batch(spark, root).collect()] == [1]
