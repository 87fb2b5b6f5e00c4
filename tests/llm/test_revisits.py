import datetime as dt

import pytest

from bonusgrid.llm.revisits import resolve_revisits

START = dt.datetime(2026, 1, 1)
SCHEMA = "record_id long, url string, fetched timestamp, status int, headers map<string,string>, segment string"


def rows_at(*records):
    """Made-up crawl records: (record_id, url, hours after the start, status, headers)."""
    return [(i, url, None if h is None else START + dt.timedelta(hours=h), status, headers, "x")
            for i, url, h, status, headers in records]


@pytest.mark.parametrize("segment", ["hour", "day", "year"])
def test_latest_earlier_response(spark, segment):
    records = rows_at(
        (1, "http://A.org:80", 0, 200, {"ETag": '"1"', "Content-Length": "9", "X": "old"}),
        (2, "http://a.org/#top", 30, 304, {"etag": 'W/"1"', "content-length": "0", "x": "new", "Connection": "close"}),
        (3, "http://a.org/", 31, 200, {"ETag": '"2"'}),
        (4, "http://a.org/", 31, 304, {"ETag": '"2"'}),  # the response at the same time isn't earlier
        (5, "http://a.org/", 80, 304, None),
        (6, "http://a.org/", 80, 304, {"Last-Modified": "today"}),
        (7, "http://b.org/", 1, 304, {}), (8, None, 1, 304, {}), (9, "http://a.org/", None, 304, {}),
        (10, "http://a.org/", 40, 404, {}), (11, None, 0, 200, {}), (12, "http://a.org/", None, 200, {}),
        (5, "http://a.org/", 80, 304, None))
    rows = sorted(resolve_revisits(spark.createDataFrame(records, SCHEMA), segment).collect(), key=lambda r: r.record_id)
    assert [(r.record_id, r.response_id, r.outcome) for r in rows] == [
        (2, 1, "resolved"), (4, 1, "changed"), (5, 3, "resolved"), (5, 3, "resolved"), (6, 3, "changed"),
        (7, None, "missing"), (8, None, "missing"), (9, None, "missing")]
    assert rows[0].headers == {"etag": 'W/"1"', "content-length": "9", "x": "new"}
    assert rows[1].headers is None and rows[2].headers == {"etag": '"2"'}


def test_no_records(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
