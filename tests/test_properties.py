"""Random inputs against plain-Python statements of the cleaning rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.functions import clean_text, parse_mixed_date
from tidewater.functions.text import NULL_TOKENS

SPACES = "\t\n\x0b\x0c\r\x1c\x1f \x85\xa0        　"
WORDS = ["nan", "NaN", "None", "NULL", "n/a", "N/A", "NA", "x", "ก.ย.", "a b", "12,5", ""]


def python_clean(s, max_len=None):
    if s is None:
        return None
    t = s.strip()
    if t == "" or t.lower() in NULL_TOKENS:
        return None
    return t[:max_len] if max_len else t


padded = st.builds(lambda a, w, b: a + w + b, st.text(alphabet=SPACES, max_size=3), st.sampled_from(WORDS) | st.text(max_size=6), st.text(alphabet=SPACES, max_size=3))


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.none() | padded, min_size=50, max_size=200))
def test_clean_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(clean_text("v", 4)).collect()]
    assert got == [python_clean(v, 4) for v in values]


LAYOUTS = [("{y}-{m}-{d}", "ymd"), ("{d}/{m}/{y}", "dmy"), ("{y}/{m}/{d}", "ymd"), ("{d}-{m}-{y}", "dmy")]


def render(date, layout, pad_m, pad_d, suffix):
    m = f"{date.month:02d}" if pad_m else str(date.month)
    d = f"{date.day:02d}" if pad_d else str(date.day)
    return layout.format(y=f"{date.year:04d}", m=m, d=d) + suffix


dates = st.builds(
    lambda date, layout, pm, pd, suffix: (render(date, layout, pm, pd, suffix), date),
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)),
    st.sampled_from([lay for lay, _ in LAYOUTS]),
    st.booleans(),
    st.booleans(),
    st.sampled_from(["", "T00:00:00", " 00:00:00"]),
)
impossible = st.sampled_from([("2026-02-31", None), ("31/04/2025", None), ("2025/13/01", None), ("n/a", None), ("", None), ("20250101", None)])


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(dates | impossible, min_size=50, max_size=200))
def test_mixed_dates_match_python(spark, cases):
    df = spark.createDataFrame([(text,) for text, _ in cases], "v string")
    got = [r[0] for r in df.select(parse_mixed_date("v")).collect()]
    assert got == [want for _, want in cases]


def test_results_do_not_depend_on_partitioning(spark, root):
    import os
    from collections import Counter

    from tidewater.operators.merge import upsert_overwrite
    from tidewater.plans import customs, fx

    folder = os.path.join(root, "odd")
    lines = spark.read.parquet(os.path.join(folder, "customs_lines.parquet"))
    a = Counter(tuple(r) for r in customs.restate(customs.mapped_lines(lines)).collect())
    b = Counter(tuple(r) for r in customs.restate(customs.mapped_lines(lines.repartition(7, "line_no"))).collect())
    assert a == b

    monthly = spark.read.parquet(os.path.join(folder, "fx_monthly_wide.parquet"))
    hist = fx.load_history_fact(spark, folder)
    rows = fx.monthly_rows(monthly)
    one = upsert_overwrite(hist, rows, fx.FX_KEY, fx.RATES, ["source_file", "line_no"])
    two = upsert_overwrite(hist.repartition(3), rows.repartition(5, "currency_code"), fx.FX_KEY, fx.RATES, ["source_file", "line_no"])
    assert Counter(tuple(r) for r in one.collect()) == Counter(tuple(r) for r in two.collect())
