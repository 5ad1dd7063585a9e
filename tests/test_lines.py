"""Header, validity and reason rules of export-line ingest on hand-made lines."""

import pytest

from sparkcluster.sources import lines as L


def frame(spark, values):
    # The lines are made up for the tests, including the deliberately broken ones.
    rows = [(i + 1, "f.csv", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no BIGINT, value STRING")


def parsed(spark, values, dim=2):
    rows = L.parse_lines(frame(spark, values), "reputation", dim).orderBy("line_id").collect()
    return [r["features"] for r in rows]


def reasons(spark, values, dim=2):
    rows = L.quarantine_lines(frame(spark, values), "reputation", dim).orderBy("line_id").collect()
    return [(r["value"], r["reason"]) for r in rows]


def test_headers_anywhere_are_dropped(spark):
    values = ["reputation,score", "1,2", "reputation,score", "reputation_x,other", "3.5,4e1"]
    assert parsed(spark, values) == [[1.0, 2.0], [3.5, 40.0]]
    assert reasons(spark, values) == []


def test_mis_cased_or_indented_headers_are_invalid_lines(spark):
    values = ["Reputation,score", " reputation,score"]
    assert reasons(spark, values) == [("Reputation,score", "not_a_number"), (" reputation,score", "not_a_number")]


def test_line_breaks_are_not_part_of_a_number(spark):
    assert reasons(spark, ["1,2\r", "1\r,2", "\r"]) == [("1,2\r", "not_a_number"), ("1\r,2", "not_a_number"), ("\r", "field_count")]
    assert parsed(spark, ["1,2\r", "1\r,2"]) == []


@pytest.mark.parametrize(
    "line, want",
    [
        ("1.5 , 1e3", [1.5, 1000.0]),
        ("\t12\t,.5", [12.0, 0.5]),
        ("+1,-2", [1.0, -2.0]),
        ("1.2000e+01,12.0", [12.0, 12.0]),
    ],
)
def test_plain_decimals_parse(spark, line, want):
    assert parsed(spark, [line]) == [want]


@pytest.mark.parametrize(
    "line, reason",
    [
        ("", "empty"),
        ("  \t ", "empty"),
        ("1,", "not_a_number"),
        ("abc,2", "not_a_number"),
        ('"1",2', "not_a_number"),
        ("nan,2", "not_a_number"),
        ("inf,2", "not_a_number"),
        ("1_000,2", "not_a_number"),
        ("1d,0x1p3", "not_a_number"),
        ("NULL,NULL", "not_a_number"),
        ("1,2,3", "field_count"),
        ("7", "field_count"),
        ("1;2", "field_count"),
        ("1e999,2", "not_finite"),
    ],
)
def test_invalid_lines_get_the_first_reason(spark, line, reason):
    assert parsed(spark, [line]) == []
    assert reasons(spark, [line]) == [(line, reason)]


def test_valid_header_and_quarantined_add_up(spark):
    values = ["reputation,x", "1,2", "", "1,2,3", "3,4", "reputation,x"]
    df = frame(spark, values)
    judged = L.classify_lines(df, "reputation", 2).collect()
    headers = sum(1 for r in judged if r["header"])
    bad = sum(1 for r in judged if r["reason"] is not None)
    good = sum(1 for r in judged if r["features"] is not None)
    assert (headers, bad, good) == (2, 2, 2)
    assert headers + bad + good == len(values)


def test_strict_parse_fails_naming_the_line(spark):
    df = frame(spark, ["reputation,x", "1,2", "oops,2"])
    with pytest.raises(Exception, match=r"f\.csv:3"):
        L.parse_lines_strict(df, "reputation", 2).count()


def test_strict_parse_returns_points_when_clean(spark):
    df = frame(spark, ["reputation,x", "1,2", "3,4"])
    assert L.parse_lines_strict(df, "reputation", 2).count() == 2


def test_ingest_refuses_an_existing_output(spark, tmp_path):
    df = frame(spark, ["reputation,x", "1,2", "x,y"])
    out = str(tmp_path / "run")
    points_path, bad_path = L.ingest_lines(spark, df, out, "reputation", 2)
    assert spark.read.parquet(points_path).count() == 1
    assert [r["reason"] for r in spark.read.parquet(bad_path).collect()] == ["not_a_number"]
    with pytest.raises(FileExistsError):
        L.ingest_lines(spark, df, out, "reputation", 2)
