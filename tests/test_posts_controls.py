import pytest

from reelpulse.plans import controls as ct
from reelpulse.plans import posts as ps
from reelpulse.sources import tables
from tests.compare import assert_same_rows
from tests.conftest import tables_dir


def _m(job):
    return lambda spark, d: job(tables.posts(spark, d))


def _c(job):
    return lambda spark, d: job(tables.controls(spark, d))


def _mc(job):
    return lambda spark, d: job(tables.posts(spark, d), tables.controls(spark, d))


CASES = [
    ("parse_posts", _m(ps.parse_posts), ps.PARSE_POSTS_SQL),
    ("malformed_messages", _m(ps.malformed_messages), ps.MALFORMED_MESSAGES_SQL),
    ("tag_occurrences", _m(ps.tag_occurrences), ps.TAG_OCCURRENCES_SQL),
    ("posts_in_language", _m(ps.posts_in_language), ps.POSTS_IN_LANGUAGE_SQL),
    ("render_post_lines", _m(ps.render_post_lines), ps.RENDER_POST_LINES_SQL),
    ("distinct_posts", _m(ps.distinct_posts), ps.DISTINCT_POSTS_SQL),
    ("posts_per_language", _m(ps.posts_per_language), ps.POSTS_PER_LANGUAGE_SQL),
    ("posts_per_language_total", _m(ps.posts_per_language_total), ps.POSTS_PER_LANGUAGE_TOTAL_SQL),
    ("language_share_per_window", _m(ps.language_share_per_window),
     ps.LANGUAGE_SHARE_PER_WINDOW_SQL),
    ("malformed_per_window", _m(ps.malformed_per_window), ps.MALFORMED_PER_WINDOW_SQL),
    ("tag_mentions_per_window", _m(ps.tag_mentions_per_window), ps.TAG_MENTIONS_PER_WINDOW_SQL),
    ("top_tag_per_window", _m(ps.top_tag_per_window), ps.TOP_TAG_PER_WINDOW_SQL),
    ("top_tags_per_window", _m(ps.top_tags_per_window), ps.TOP_TAGS_PER_WINDOW_SQL),
    ("tag_mentions_per_language_window", _m(ps.tag_mentions_per_language_window),
     ps.TAG_MENTIONS_PER_LANGUAGE_WINDOW_SQL),
    ("distinct_tags_per_window", _m(ps.distinct_tags_per_window), ps.DISTINCT_TAGS_PER_WINDOW_SQL),
    ("top_tags_overall", _m(ps.top_tags_overall), ps.TOP_TAGS_OVERALL_SQL),
    ("top_tags_per_language", _m(ps.top_tags_per_language), ps.TOP_TAGS_PER_LANGUAGE_SQL),
    ("tag_pair_counts", _m(ps.tag_pair_counts), ps.TAG_PAIR_COUNTS_SQL),
    ("tag_trend_per_hour", _m(ps.tag_trend_per_hour), ps.TAG_TREND_PER_HOUR_SQL),
    ("tag_first_seen", _m(ps.tag_first_seen), ps.TAG_FIRST_SEEN_SQL),
    ("tag_language_spread", _m(ps.tag_language_spread), ps.TAG_LANGUAGE_SPREAD_SQL),
    ("late_arrivals_per_window", _m(ps.late_arrivals_per_window), ps.LATE_ARRIVALS_PER_WINDOW_SQL),
    ("late_arrivals_small_blocks", _m(lambda m: ps.late_arrivals_per_window(m, block=64)),
     ps.LATE_ARRIVALS_PER_WINDOW_SQL),
    ("parse_controls", _c(ct.parse_controls), ct.PARSE_CONTROLS_SQL),
    ("switch_entries", _c(ct.switch_entries), ct.INGEST_CONTROL_STREAM_SQL),
    ("invalid_control_entries", _c(ct.invalid_control_entries), ct.INVALID_CONTROL_ENTRIES_SQL),
    ("language_switch_state", _c(ct.language_switch_state), ct.LANGUAGE_SWITCH_STATE_SQL),
    ("language_switch_history", _c(ct.language_switch_history), ct.LANGUAGE_SWITCH_HISTORY_SQL),
    ("language_on_intervals", _c(ct.language_on_intervals), ct.LANGUAGE_ON_INTERVALS_SQL),
    ("asof_gated_posts", _mc(ct.asof_gated_posts), ct.ASOF_GATED_POSTS_SQL),
    ("gated_tags", _mc(ct.gated_tags), ct.GATED_TAGS_SQL),
    ("window_language_switch_effect", _mc(ct.window_language_switch_effect),
     ct.WINDOW_LANGUAGE_SWITCH_EFFECT_SQL),
    ("gated_tag_counts_per_window", _mc(ct.gated_tag_counts_per_window),
     ct.GATED_TAG_COUNTS_PER_WINDOW_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_job_batch_form_matches_sql(spark, folder, name, job, sql):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), d, sql)
