"""Streams over a folder that grows between runs: restarting from the
checkpoint neither loses nor repeats rows, and the result equals the batch
job over all files.  All messages are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest

from reelpulse.plans import controls as ct
from reelpulse.plans import posts as ps
from reelpulse.schemas import MESSAGES
from reelpulse.streaming import jobs as sj
from reelpulse.streaming import totals as tt
from reelpulse.streaming.sources import envelope_stream

T0 = dt.datetime(2024, 1, 1)


def _post(seq, seconds, lang, tags):
    hashtags = ",".join('{"text":"%s"}' % t for t in tags)
    value = '{"text":"p%d","lang":"%s","entities":{"hashtags":[%s]}}' % (seq, lang, hashtags)
    return (seq, T0 + dt.timedelta(seconds=seconds), value)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder):
    return envelope_stream(spark, folder + "/*", max_files_per_trigger=1)


FIRST = [_post(1, 5, "en", ["a", "b"]), _post(2, 65, "es", ["a"]), (3, T0, "{broken"),
         _post(4, 70, "en", ["c"])]
SECOND = [_post(5, 30, "en", ["a"]), _post(6, 125, "fr", []), _post(4, 70, "en", ["c"]),
          (7, T0, "")]


def _batch(spark, rows):
    return spark.createDataFrame(rows, MESSAGES)


def test_ingest_restarts_without_loss_or_repeat(spark):
    src, root = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    _write(spark, src, "part1", FIRST)
    sj.ingest_posts(_stream(spark, src), root)
    _write(spark, src, "part2", SECOND)
    sj.ingest_posts(_stream(spark, src), root)
    sj.ingest_posts(_stream(spark, src), root)          # nothing new: no change
    got = sorted(r.seq for r in sj.read_posts(spark, root).collect())
    assert got == [1, 2, 4, 4, 5, 6]
    bad = sorted((r.seq, r.reason) for r in sj.read_quarantine(spark, root).collect())
    assert bad == [(3, "invalid"), (7, "blank")]


def _run(spark, src, root, job):
    tt.run_totals(_stream(spark, src), root, job)


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("job,batch", [
    (tt.TAG_MENTIONS_PER_WINDOW, ps.tag_mentions_per_window), (tt.POSTS_PER_LANGUAGE, ps.posts_per_language),
    (tt.TOP_TAG_PER_WINDOW, ps.top_tag_per_window), (tt.POSTS_PER_LANGUAGE_TOTAL, ps.posts_per_language_total)],
    ids=lambda x: getattr(x, "name", ""))
def test_late_rows_count_after_restart(spark, tmp_path, job, batch):
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    late = [_post(8, 6, "en", ["b", "b", "z"]), _post(9, 126, "en", ["y"])]
    for n, part in enumerate((FIRST, SECOND, late, [])):  # the last run finds nothing new
        if part:
            _write(spark, src, f"part{n}", part)
        _run(spark, src, root, job)
    assert _rows(tt.read_totals(spark, root, job)) == _rows(batch(_batch(spark, FIRST + SECOND + late)))


def test_top_tags_of_a_window_survive_corrections_in_any_order(spark, tmp_path):
    src, root, job = str(tmp_path / "src"), str(tmp_path / "out"), tt.top_tags_per_window(2)
    parts = [[_post(1, 5, "en", ["a", "b", "b", "c", "c", "c"]), _post(2, 65, "en", ["x"])], [_post(3, 6, "en", ["a"])],
             [_post(4, 7, "en", ["d"] * 3)], [_post(5, 8, "en", ["b", "b"]), _post(6, 9, "en", ["a"])]]
    for n, part in enumerate(parts):
        _write(spark, src, f"part{n}", part)
    _run(spark, src, root, job)
    assert _rows(tt.read_totals(spark, root, job)) == _rows(ps.top_tags_per_window(_batch(spark, sum(parts, [])), 2))


def test_rows_of_a_replayed_batch_replace_its_own(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tt, "MERGE_EVERY", 2)
    root, job = str(tmp_path), tt.POSTS_PER_LANGUAGE_TOTAL
    totals = [[("en", 1), ("es", 5)], [("en", 2)], [("fr", 1)], [("en", 3)], [("es", 6)]]
    for n in [0, 1, 2, 2, 3, 4, 4]:
        tt._write_rows(spark.createDataFrame(totals[n], "language string, post_count long"), root, job, n)
    assert _rows(tt.read_totals(spark, root, job)) == [("en", 3), ("es", 6), ("fr", 1)]
    assert sorted(f for f in os.listdir(f"{root}/{job.name}/group=2") if "=" in f) == ["batch_id=4"]


def test_windows_are_written_once_complete_and_corrected_by_late_posts(spark, tmp_path):
    src, root, job = str(tmp_path / "src"), str(tmp_path / "out"), tt.POSTS_PER_LANGUAGE

    def finished():
        return sorted((r.window_end.minute, r.language, r.post_count) for r in tt.read_finished(spark, root, job).collect())

    _write(spark, src, "part1", FIRST)                   # minutes 0 and 1; minute 1 stays open
    _run(spark, src, root, job)
    assert finished() == [(1, "en", 1)]
    _write(spark, src, "part2", SECOND)                  # late in minute 0; minute 2 opens
    for _ in range(2):                                   # the second run finds nothing new
        _run(spark, src, root, job)
    assert finished() == [(1, "en", 2), (2, "en", 2), (2, "es", 1)]
    assert sorted(r.seq for r in sj.read_quarantine(spark, root).collect()) == [3, 7]


def test_stream_gate_equals_batch_gate(spark):
    posts_dir, ctl_dir = tempfile.mkdtemp(prefix="p-"), tempfile.mkdtemp(prefix="c-")
    root = tempfile.mkdtemp(prefix="out-")
    controls1 = [(1, T0 + dt.timedelta(seconds=1), "en=true")]
    controls2 = [(2, T0 + dt.timedelta(seconds=100), "en=false,es=true")]
    _write(spark, posts_dir, "a", FIRST)
    _write(spark, ctl_dir, "a", controls1)
    stream = sj.tagged_union(_stream(spark, posts_dir), _stream(spark, ctl_dir))
    sj.gate_stream(stream, root)
    _write(spark, posts_dir, "b", SECOND)
    _write(spark, ctl_dir, "b", controls2)
    stream = sj.tagged_union(_stream(spark, posts_dir), _stream(spark, ctl_dir))
    sj.gate_stream(stream, root)
    got = sorted(map(tuple, sj.read_gated_tags(spark, root).collect()))
    want = ct.gated_tags(_batch(spark, FIRST + SECOND), _batch(spark, controls1 + controls2))
    assert got == sorted(map(tuple, want.collect()))


def test_watermark_drops_rows_behind_it(spark):
    src, root = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    _write(spark, src, "1", [_post(1, 0, "en", []), _post(2, 3600, "en", [])])
    _write(spark, src, "2", [_post(3, 3700, "en", [])])
    _write(spark, src, "3", [_post(4, 10, "en", []), _post(5, 3610, "en", [])])
    sj.posts_per_language_with_lateness(_stream(spark, src), root, delay="10 minutes")
    got = {(r.window_end.hour, r.window_end.minute): r.post_count
           for r in sj.read_late_counts(spark, root).collect()}
    assert got[(0, 1)] == 1            # seq 4 arrived an hour behind and was dropped
    assert got[(1, 1)] == 2 and got[(1, 2)] == 1


@pytest.mark.parametrize("cuts", [(), (2,), (1, 3, 5)])
def test_live_gate_does_not_depend_on_batches(spark, tmp_path, cuts):
    posts = [_post(n, n * 10, "en" if n % 4 else "es", ["a", f"t{n}"]) for n in range(8)]
    lines = [(n, T0 + dt.timedelta(seconds=n * 10 - 5), v) for n, v in enumerate(
        ["en=true", "es=true", "en=false", "x=true,en=true", "es=false", "en=false,en=true"])]
    edges = [0, *cuts, 8]
    for start, end in zip(edges, edges[1:]):
        _write(spark, str(tmp_path / "p"), f"{start}", posts[start:end])
        _write(spark, str(tmp_path / "c"), f"{start}", lines[start:end])
        sj.live_gated_tags(_stream(spark, str(tmp_path / "p")), _stream(spark, str(tmp_path / "c")),
                           str(tmp_path / "o"), str(tmp_path / "k"), time_col="ts", parts=3)
    want = ct.gated_tags(_batch(spark, posts), _batch(spark, lines))
    assert _rows(spark.read.parquet(str(tmp_path / "o"))) == _rows(want)


def test_live_gate_on_event_time_equals_batch_gate(spark):
    msgs = _batch(spark, FIRST + SECOND)
    lines = _batch(spark, [(1, T0 + dt.timedelta(seconds=1), "en=true"),
                           (2, T0 + dt.timedelta(seconds=100), "en=false,es=true")])
    src_p, src_c = tempfile.mkdtemp(prefix="p-"), tempfile.mkdtemp(prefix="c-")
    msgs.coalesce(1).write.mode("overwrite").parquet(src_p + "/a")
    lines.coalesce(1).write.mode("overwrite").parquet(src_c + "/a")
    out = tempfile.mkdtemp(prefix="live-")
    sj.live_gated_tags(_stream(spark, src_p), _stream(spark, src_c), out + "/o", out + "/c",
                       time_col="ts")
    got = sorted(map(tuple, spark.read.parquet(out + "/o").collect()))
    want = sorted(map(tuple, ct.gated_tags(msgs, lines).collect()))
    assert got == want


def test_chained_watermarked_top_tag_emits_closed_windows(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="top-")
    _write(spark, src, "1", [_post(1, 5, "en", ["a", "b", "b"]), _post(2, 65, "en", ["c"])])
    _write(spark, src, "2", [_post(3, 3600, "en", ["z"])])
    _write(spark, src, "3", [_post(4, 3700, "en", ["y"])])
    sj.top_tag_per_window_watermarked(_stream(spark, src), out + "/o", out + "/c",
                                      delay="1 minute")
    got = sorted((r.window_start.hour, r.window_start.minute, r.tag, r.mentions)
                 for r in spark.read.parquet(out + "/o").collect())
    assert (0, 0, "b", 2) in got and (0, 1, "c", 1) in got
    assert all(h < 1 or m < 2 for h, m, _, _ in got)


def test_dedup_with_bounded_state_drops_copies(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="dd-")
    _write(spark, src, "1", [_post(1, 5, "en", []), _post(2, 10, "en", [])])
    _write(spark, src, "2", [_post(1, 5, "en", []), _post(3, 20, "en", [])])
    sj.distinct_messages(_stream(spark, src), out + "/o", out + "/c", delay="1 hour")
    assert sorted(r.seq for r in spark.read.parquet(out + "/o").collect()) == [1, 2, 3]


def test_stream_gate_uses_entries_from_earlier_days(spark):
    posts_dir, ctl_dir = tempfile.mkdtemp(prefix="p-"), tempfile.mkdtemp(prefix="c-")
    root = tempfile.mkdtemp(prefix="out-")
    day = 86400
    controls = [(1, T0 + dt.timedelta(seconds=1), "en=true,es=true"),
                (2, T0 + dt.timedelta(seconds=day + 5), "es=false"),
                (3, T0 + dt.timedelta(seconds=3 * day), "en=false")]
    later = [_post(10, 2 * day, "en", ["a"]), _post(11, 2 * day, "es", ["b"]),
             _post(12, 3 * day, "en", ["c"]), _post(13, day + 1, "es", ["d"])]
    _write(spark, ctl_dir, "a", controls)
    _write(spark, posts_dir, "a", [_post(9, 0, "en", ["z"])])
    stream = sj.tagged_union(_stream(spark, posts_dir), _stream(spark, ctl_dir))
    sj.gate_stream(stream, root)
    _write(spark, posts_dir, "b", later)
    stream = sj.tagged_union(_stream(spark, posts_dir), _stream(spark, ctl_dir))
    sj.gate_stream(stream, root)
    got = sorted(map(tuple, sj.read_gated_tags(spark, root).collect()))
    assert got == [(10, "en", "a"), (13, "es", "d")]


def test_late_control_line_decides_posts_of_earlier_batches(spark):
    posts_dir, ctl_dir = tempfile.mkdtemp(prefix="p-"), tempfile.mkdtemp(prefix="c-")
    roots = [tempfile.mkdtemp(prefix="out-") for _ in range(2)]
    posts = [[_post(1, 50, "en", ["a", "a"]), _post(2, 50, "es", ["b"])], [_post(3, 70, "en", ["c"])],
             [_post(1, 50, "en", ["a", "a"])]]
    controls = [[(1, T0 + dt.timedelta(seconds=1), "es=true")],
                [(2, T0 + dt.timedelta(seconds=10), "en=true,es=false")],
                [(3, T0 + dt.timedelta(seconds=60), "en=false")]]
    for part in range(3):
        _write(spark, posts_dir, f"{part}", posts[part])
        _write(spark, ctl_dir, f"{part}", controls[part])
        for root, counted in zip(roots, (False, True)):
            stream = sj.tagged_union(_stream(spark, posts_dir), _stream(spark, ctl_dir))
            sj.gate_stream(stream, root, counts_per_window=counted)
    got = sorted(map(tuple, sj.read_gated_tags(spark, roots[0]).collect()))
    want = ct.gated_tags(_batch(spark, sum(posts, [])), _batch(spark, sum(controls, [])))
    assert got == sorted(map(tuple, want.collect())) == [(1, "en", "a")] * 4
    counts = [(r.language, r.tag, r.mentions) for r in sj.read_gated_tag_counts(spark, roots[1]).collect()]
    assert counts == [("en", "a", 4)]


def test_late_posts_are_dropped_however_the_replay_is_cut(spark):
    rows = [_post(1, 0, "en", []), _post(2, 3600, "en", []), _post(3, 10, "en", []),
            _post(4, 3000, "en", []), _post(5, 2999, "es", []), _post(6, 3700, "es", [])]
    on_time, newest = {}, None
    for _, ts, value in rows:
        if newest is None or ts >= newest - dt.timedelta(minutes=10):
            key = ("en" if '"en"' in value else "es", ts.replace(second=0) + dt.timedelta(minutes=1))
            on_time[key] = on_time.get(key, 0) + 1
        newest = max(newest or ts, ts)
    for cuts in ([rows], [rows[:2], rows[2:5], rows[5:]]):
        src, root = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
        for i, part in enumerate(cuts):
            _write(spark, src, f"{i}", part)
            sj.posts_per_language_with_lateness(_stream(spark, src), root)
        got = {(r.language, r.window_end): r.post_count for r in sj.read_late_counts(spark, root).collect()}
        assert got == on_time


@pytest.fixture
def kept(monkeypatch):
    """How many whole messages of posts each stored intermediate result holds."""
    from pyspark.sql.classic.dataframe import DataFrame
    counts, persist = [], DataFrame.persist

    def counted(df, *level):
        if "value" in df.columns:
            counts.append(df.where("value like '%hashtags%'").count())
        return persist(df, *level)
    monkeypatch.setattr(DataFrame, "persist", counted)
    return counts


def test_ingest_keeps_no_whole_messages_in_memory(spark, tmp_path, kept):
    _write(spark, str(tmp_path / "in"), "part1", FIRST)
    sj.ingest_posts(_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"))
    assert kept == [0]
    assert [r.value for r in sj.read_quarantine(spark, str(tmp_path / "out")).collect()] == ["{broken"]


def test_posts_in_one_language_keep_no_whole_messages_in_memory(spark, tmp_path, kept):
    _write(spark, str(tmp_path / "in"), "part1", FIRST)
    sj.ingest_posts(_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"), language="ES")
    assert kept == [0]
    assert [r.seq for r in sj.read_posts(spark, str(tmp_path / "out")).collect()] == [2]


def _gated(spark, folder, counts_per_window):
    """Runs the gate on made-up posts and lines, one of which looks like a message."""
    _write(spark, f"{folder}/p", "part1", FIRST)
    _write(spark, f"{folder}/c", "part1", [(1, T0, "en=true"), (2, T0, '{"en":1}')])
    stream = sj.tagged_union(_stream(spark, f"{folder}/p"), _stream(spark, f"{folder}/c"))
    sj.gate_stream(stream, f"{folder}/out", counts_per_window=counts_per_window)
    assert spark.read.parquet(f"{folder}/out/{sj.INVALID_OUT}").count() == 1


def test_gate_counts_keep_no_whole_messages_in_memory(spark, tmp_path, kept):
    _gated(spark, str(tmp_path), counts_per_window=True)
    assert kept == [0]
    rows = sj.read_gated_tag_counts(spark, str(tmp_path / "out")).collect()
    assert sorted((r.tag, r.mentions) for r in rows) == [("a", 1), ("b", 1), ("c", 1)]


def test_gated_tags_keep_no_whole_messages_in_memory(spark, tmp_path, kept):
    _gated(spark, str(tmp_path), counts_per_window=False)
    assert kept == [0]
    assert sorted(r.tag for r in sj.read_gated_tags(spark, str(tmp_path / "out")).collect()) == ["a", "b", "c"]


@pytest.fixture
def stored(monkeypatch):
    """Posts (seq) that each stored intermediate result of messages holds, and in how many parts."""
    from pyspark.sql.classic.dataframe import DataFrame
    found, persist = [], DataFrame.persist

    def listed(df, *level):
        if "value" in df.columns:
            found.append((sorted(r.seq for r in df.where("kind = 'post'").collect()), df.rdd.getNumPartitions()))
        return persist(df, *level)
    monkeypatch.setattr(DataFrame, "persist", listed)
    return found


def test_posts_in_one_language_store_no_others_and_parts_not_bound_to_files(spark, tmp_path, stored):
    _write(spark, str(tmp_path / "in"), "part1", FIRST)
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")                       # else so few rows become one part
    try:
        sj.ingest_posts(_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"), language="ES")
    finally:
        spark.conf.set(merge, before)
    assert stored == [([2], 8)]                          # 8 shuffle partitions; the file is read in 4
    assert [r.seq for r in sj.read_quarantine(spark, str(tmp_path / "out")).collect()] == [3]


@pytest.mark.parametrize("counts_per_window", [True, False])
def test_gate_stores_no_posts_without_tags(spark, tmp_path, stored, counts_per_window):
    _write(spark, str(tmp_path / "p"), "part1", [*FIRST, *SECOND])
    _write(spark, str(tmp_path / "c"), "part1", [(1, T0, "fr=true,es=true")])
    stream = sj.tagged_union(_stream(spark, str(tmp_path / "p")), _stream(spark, str(tmp_path / "c")))
    sj.gate_stream(stream, str(tmp_path / "out"), counts_per_window=counts_per_window)
    assert [seqs for seqs, _ in stored] == [[1, 2, 4, 4, 5]]
    read = sj.read_gated_tag_counts if counts_per_window else sj.read_gated_tags
    assert [(r.language, r.tag) for r in read(spark, str(tmp_path / "out")).collect()] == [("es", "a")]


@pytest.mark.parametrize("counts_per_window", [True, False])
def test_gate_stores_parts_not_bound_to_files(spark, tmp_path, stored, counts_per_window):
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")                       # else so few rows become one part
    try:
        _gated(spark, str(tmp_path), counts_per_window)
    finally:
        spark.conf.set(merge, before)
    assert [parts for _, parts in stored] == [8]         # 8 shuffle partitions; the files are read in 4
