"""The live report, on the real clock.  All messages are made up for the tests."""

import time

from reelpulse.schemas import MESSAGES
from reelpulse.streaming import live
from tests.test_stream_restart import T0, _post, _stream, _write


def test_a_window_is_printed_after_its_end_though_nothing_follows(spark, tmp_path, capsys):
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    rows = [_post(1, 0, "en", ["b", "a"]), _post(2, 999, "es", ["b", "a"]), _post(3, 5, "en", []), (4, T0, "{broken")]
    _write(spark, src, "1", rows)
    for expected in ([("en", 2), ("es", 1)], [("fr", 1)]):
        query = live.report_windows(_stream(spark, src), root, size="3 seconds")
        live.stop_when_reported(query, 3)
        report = live.read_reports(spark, root).orderBy("window_start").collect()[-1]
        assert [tuple(x) for x in report.languages] == expected
        assert 0 < time.time() - report.window_end.timestamp() < 60
        _write(spark, src, "2", [_post(9, 0, "fr", [])]) if expected[0][0] == "en" else None
    first, second = live.read_reports(spark, root).orderBy("window_start").collect()
    assert (first.posts, first.top_tag, first.mentions) == (3, "a", 2)
    assert (second.posts, second.top_tag, second.mentions) == (1, None, None)
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(": ", 1)[1] for line in lines] == ["3 posts: en 2, es 1; top tag a (2)", "1 posts: fr 1"]


def test_an_empty_stream_reports_nothing(spark, tmp_path):
    spark.createDataFrame([], MESSAGES).write.parquet(str(tmp_path / "src" / "1"))
    query = live.report_windows(_stream(spark, str(tmp_path / "src")), str(tmp_path / "out"), size="1 second")
    time.sleep(8)
    query.stop()
    assert live.read_reports(spark, str(tmp_path / "out")).collect() == []
