"""Rendering station rows as fixed-width lines and parsing them back is lossless."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stationkit.sources.fixed_width import STATION_LAYOUT, parse_fixed_width, render_fixed_width

SCHEMA = ("station_id string, latitude double, longitude double, elevation double, state_code string, "
          "name string, gsn_flag string, hcn_crn_flag string, wmo_id string")
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def text(max_len, inner_space=False):
    alphabet = LETTERS + (" " if inner_space else "")
    word = st.text(alphabet, min_size=1, max_size=max_len).map(str.strip).filter(bool)
    return st.none() | word


def fixed(lo, hi, places):
    return st.none() | st.integers(int(lo * 10 ** places), int(hi * 10 ** places)).map(
        lambda v: v / 10 ** places)


row = st.tuples(
    st.text(LETTERS, min_size=11, max_size=11),
    fixed(-90, 90, 4), fixed(-180, 180, 4), fixed(-999.9, 9999.9, 1),
    text(2), text(30, inner_space=True), st.sampled_from([None, "GSN"]),
    st.sampled_from([None, "HCN", "CRN"]), text(5),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=40))
def test_render_parse_round_trip(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    lines = render_fixed_width(df, STATION_LAYOUT)
    back = parse_fixed_width(lines, STATION_LAYOUT)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
