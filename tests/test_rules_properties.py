"""Row rules agree with plain Python on generated text (Hypothesis)."""

from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gatekeep.functions import bag_key, cell_int, collapse_ws, strip_ws
from gatekeep.functions.text import WHITE_SPACE

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

texts = st.lists(st.text(alphabet=st.sampled_from(list("abZ9-.") + list(WHITE_SPACE)), max_size=12), min_size=1, max_size=40)
numbers = st.lists(
    st.one_of(
        st.integers(-10**6, 10**6).map(str),
        st.decimals(-10**6, 10**6, places=3, allow_nan=False, allow_infinity=False).map(str),
        st.sampled_from(["", "n/a", "NaN", "12.0", " 12 ", "1e3", "-0.5", "abc"]),
    ).flatmap(lambda s: st.sampled_from([s, f" {s}", f"{s} ", f"\t{s} "])),
    min_size=1,
    max_size=40,
)
keys = st.lists(
    st.tuples(st.integers(0, 10**7), st.sampled_from(["", ".0", ".00", ".5", "a"]), st.sampled_from(["", " ", "　"])).map(
        lambda t: f"{t[2]}{t[0]}{t[1]}{t[2]}"
    ),
    min_size=1,
    max_size=40,
)


def run(spark, values, rule):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(rule("v")).collect()]


@SETTINGS
@given(values=texts)
def test_strip_and_collapse_match_python(spark, values):
    assert run(spark, values, strip_ws) == [v.strip(WHITE_SPACE) for v in values]
    assert run(spark, values, collapse_ws) == [" ".join(v.split()) for v in values]


def truncated(text):
    try:
        d = Decimal(text.strip(WHITE_SPACE))
    except InvalidOperation:
        return 0
    if not d.is_finite():
        return 0
    return int(d)


@SETTINGS
@given(values=numbers)
def test_cells_truncate_toward_zero(spark, values):
    assert run(spark, values, cell_int) == [truncated(v) for v in values]


def canonical(text):
    k = text.strip(WHITE_SPACE)
    head, dot, tail = k.partition(".")
    if dot and head.lstrip("-").isdigit() and tail and set(tail) == {"0"}:
        k = head
    return k or None


@SETTINGS
@given(values=keys)
def test_bag_keys(spark, values):
    assert run(spark, values, bag_key) == [canonical(v) for v in values]
