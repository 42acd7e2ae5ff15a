"""Parsing of single messages.  All of them are made up for the tests."""

import datetime as dt

import pytest

from reelpulse.operators import posts as po
from reelpulse.schemas import MESSAGES
from reelpulse.streaming import jobs as sj
from reelpulse.streaming import totals as tt
from tests.test_stream_restart import _stream, _write

T0 = dt.datetime(2024, 1, 1)
POSTS = {
    '{"lang":"en"}': ("en", "", []),
    ' {"lang":"en"}\n': ("en", "", []),
    '{"lang":1.50,"text":1e3}': ("1.50", "1e3", []),
    '{"lang":-0.10,"text":12345678901234567890123,"user":{"lang":7.5}}': ("-0.10", "12345678901234567890123", []),
    '{"lang":"1.5","text":true}': ("1.5", "true", []),
    '{"entities":{"hashtags":[{"text":"a"},5,{"text":"b"},"x",{"text":null},null,{"text":"a"}]}}': ("", "", ["a", "b", "a"]),
    '{"lang":"en","entities":{"hashtags":{"text":"a"}}}': ("en", "", []),
    '{"lang":"en","text":"t","entities":5}': ("en", "t", []),
    '{"text":"a ] } , {"}': ("", "a ] } , {", []),
    '{}': ("", "", []),
}
MALFORMED = {
    '{"lang":"en"}}': "invalid", '{"a":1}{"b":2}': "invalid", '{"lang":"en"} x}': "invalid", '{"lang":"en"} x': "invalid",
    '{"a":1},{"b":2}': "invalid", '{"lang":"en"}] x}': "invalid", "[1] x": "invalid", "{'lang':'en'}": "invalid", '{"a":': "invalid",
    "[1]": "not_object", "null": "not_object", "5": "not_object", '"{}"': "not_object", "": "blank", " \n\t": "blank",
}


def test_posts_and_malformed_messages(spark):
    rows = [(i, T0, v) for i, v in enumerate([*POSTS, *MALFORMED])]
    messages = spark.createDataFrame(rows, MESSAGES)
    posts = {rows[r.seq][2]: (r.language, r.text, r.tags) for r in po.parse_posts(messages).collect()}
    assert posts == POSTS
    assert {r.value: r.reason for r in po.malformed_messages(messages).collect()} == MALFORMED


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_current_posts_do_not_depend_on_delivery(spark, tmp_path, order):
    def post(seq, post_id, text):
        return seq, T0, '{"id":%s,"text":"%s","lang":"en"}' % (post_id, text)

    big = 9007199254740993  # one more than a double can tell apart
    parts = [[post(1, big, "a"), post(2, big - 1, "b"), post(3, 7, "old"), (4, T0, "{broken"), post(5, '"12"', "no id")],
             [(6, T0, '{"delete":{"status":{"id":%d}}}' % big), (7, T0, '{"delete":{"status":{"id":99}}}'), post(8, 7, "new")],
             [post(3, 7, "old"), post(9, 99, "gone"), post(10, 1.0, "no whole number"), (11, T0, '{"delete":null,"id":7}')]]
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    for n in order:
        _write(spark, src, f"{n}", parts[n])
        tt.run_totals(_stream(spark, src), root, tt.CURRENT_POSTS)
    rows = tt.read_totals(spark, root, tt.CURRENT_POSTS).orderBy("post_id").collect()
    assert [(r.post_id, r.seq, r.text, r.tags) for r in rows] == [(7, 8, "new", []), (big - 1, 2, "b", [])]
    assert [r.seq for r in sj.read_quarantine(spark, root).collect()] == [4]
