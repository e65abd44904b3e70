"""The date-text rule against a plain Python statement of it, on generated texts."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationlab.functions.dates import parse_date_text

RULE = re.compile(r"(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?", re.S | re.A)


def python_rule(text):
    if text is None:
        return None
    m = RULE.fullmatch(text.strip(" "))
    if not m:
        return None
    year, month, day = int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1)
    if year == 0:
        return "year0"
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


digits = st.integers(min_value=0, max_value=40).map(str)
texts = st.one_of(
    st.none(),
    st.text(max_size=12),
    st.builds(
        lambda y, m, d, sep, suffix, pad, lead: f"{lead}{y}{sep}{m}{sep}{d}{suffix}{pad}",
        st.integers(min_value=1, max_value=9999).map(lambda v: f"{v:04d}"),
        st.one_of(digits, digits.map(lambda v: v.zfill(2)), st.just("")),
        st.one_of(digits, digits.map(lambda v: v.zfill(2)), st.just("")),
        st.sampled_from(["-", "/", "", "."]),
        st.sampled_from(["", " 10:00:00", "T08:30", "T", " ", "Z", "x", " junk"]),
        st.sampled_from(["", " ", "  "]),
        st.sampled_from(["", " "]),
    ),
    st.builds(lambda y: f"{y:04d}", st.integers(min_value=1, max_value=9999)),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=20, max_size=60))
def test_parse_matches_rule(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r.d for r in df.select(parse_date_text(F.col("t")).cast("string").alias("d")).collect()]
    for text, value in zip(batch, got):
        expected = python_rule(text)
        if expected == "year0":
            continue
        assert (value if value is None else dt.date.fromisoformat(value)) == expected, text
