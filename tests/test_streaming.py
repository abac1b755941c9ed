import os
import tempfile

from paddock.operators import live
from paddock.sources.tables import Tables
from paddock.streaming import feed
from tests.conftest import assert_frames_match


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_gate_matches_sql(spark, duck, sf_dir):
    assert_frames_match(feed.live_session_gate(spark, sf_dir), duck, live.LIVE_SESSION_GATE_SQL)


def test_capture_matches_sql(spark, duck, sf_dir):
    assert_frames_match(feed.live_timing_capture(spark, sf_dir), duck, live.LIVE_ROWS_SQL)


def test_capture_survives_restart(spark, sf_dir):
    base = tempfile.mkdtemp(prefix="capture-")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    # Two runs over the same checkpoint: the second finds nothing new.
    for _ in range(2):
        feed._run(feed.start_capture(spark, sf_dir, out, ckpt), ckpt)
    got = spark.read.parquet(out).select(*live.CAPTURE_COLUMNS)
    t = Tables(spark, sf_dir)
    want = live.live_timing_rows(t.live_timing, t.session_status)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_board_matches_sql(spark, duck, sf_dir):
    assert_frames_match(feed.live_position_board(spark, sf_dir), duck, live.LIVE_POSITION_BOARD_SQL)


def test_switches_match_sql(spark, duck, sf_dir):
    assert_frames_match(feed.new_session_detection(spark, sf_dir), duck,
                        live.NEW_SESSION_DETECTION_SQL)


def test_board_equals_batch_latest(spark, sf_dir):
    board = feed.live_position_board(spark, sf_dir)
    t = Tables(spark, sf_dir)
    want = feed._latest(feed.board_updates(t.live_timing, t.session_status))
    cols = feed.BOARD_COLUMNS
    assert _rows(board, cols) == _rows(want, cols)


def test_board_merge_is_idempotent(spark, sf_dir):
    t = Tables(spark, sf_dir)
    updates = feed.board_updates(t.live_timing, t.session_status)
    path = os.path.join(tempfile.mkdtemp(prefix="board-"), "board")
    from pyspark.sql import functions as F
    odd = F.pmod(F.xxhash64("poll_id"), F.lit(2)) == 1
    # Newer half first, then the rest, then the rest again.
    for part in [updates.filter(odd), updates.filter(~odd), updates.filter(~odd)]:
        feed.merge_board(spark, part, path)
    got = spark.read.parquet(path)
    want = feed._latest(updates)
    cols = feed.BOARD_COLUMNS
    assert _rows(got, cols) == _rows(want, cols)


def test_switches_equal_batch_answer(spark, sf_dir):
    got = feed.new_session_detection(spark, sf_dir)
    t = Tables(spark, sf_dir)
    want = feed.switches_batch(t.session_status, t.meetings)
    assert _rows(got, feed.SWITCH_COLUMNS) == _rows(want, feed.SWITCH_COLUMNS)


def test_switch_hand_case(spark):
    # Made-up live polls whose meeting keys run 1, 1, 2, 1.
    status = spark.createDataFrame(
        [(i, f"2024-01-01 00:0{i}:00", "x", "R", 2024, m, 1, "Ongoing")
         for i, m in enumerate([1, 1, 2, 1], start=1)],
        "poll_id long, polled_at string, circuit_short_name string, session_name string, "
        "year int, meeting_key long, session_key long, status string"
    ).selectExpr("poll_id", "cast(polled_at as timestamp) polled_at", "circuit_short_name",
                 "session_name", "year", "meeting_key", "session_key", "status")
    meetings = spark.createDataFrame([(1, "s"), (2, "s")], "meeting_key long, series string")
    rows = feed.switches_batch(status, meetings).collect()
    assert [r.poll_id for r in sorted(rows, key=lambda r: r.poll_id)] == [1, 3, 4]


def test_switches_carry_state_across_batches_and_restart(spark, sf_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from paddock.sources.tables import read_table
    base = tempfile.mkdtemp(prefix="switch-stream-")
    tables = os.path.join(base, "tables")
    status = read_table(spark, sf_dir, "session_status")
    read_table(spark, sf_dir, "meetings").write.parquet(os.path.join(tables, "meetings.parquet"))
    # The status table split into three time-ordered parts, landed one by one.
    part = status.withColumn("_part", F.ntile(3).over(Window.orderBy("polled_at", "poll_id")))
    landing = os.path.join(tables, "session_status.parquet")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    for k in (1, 2):
        part.filter(F.col("_part") == k).drop("_part").coalesce(1).write.mode("append").parquet(landing)
    feed._run(feed.start_switches(spark, tables, out, ckpt, max_files=1), ckpt)
    part.filter(F.col("_part") == 3).drop("_part").coalesce(1).write.mode("append").parquet(landing)
    feed._run(feed.start_switches(spark, tables, out, ckpt, max_files=1), ckpt)
    got = feed.read_switches(spark, out)
    want = feed.switches_batch(status, read_table(spark, sf_dir, "meetings"))
    assert _rows(got, feed.SWITCH_COLUMNS) == _rows(want, feed.SWITCH_COLUMNS)


def test_streams_lose_nothing_out_of_order(spark, sf_dir):
    """Feed and poll files land out of time order, polls after their feed
    rows, the first batch has no live row, and the jobs restart in between."""
    from pyspark.sql import functions as F
    base = tempfile.mkdtemp(prefix="late-")
    tables = os.path.join(base, "tables")
    t = Tables(spark, sf_dir)
    t.meetings.write.parquet(os.path.join(tables, "meetings.parquet"))
    share = F.pmod(F.xxhash64("poll_id"), F.lit(3))
    idle = live.gate(t.session_status).filter("not is_live").select("poll_id")
    feeds = [t.live_timing.join(idle, "poll_id", "left_semi").select(*live.FEED_COLUMNS),
             t.live_timing.filter(share == 2), t.live_timing.filter(share < 2)]
    polls = [t.session_status.filter(share == 0), t.session_status.filter(share == 1),
             t.session_status.filter(share == 2)]
    out = {k: os.path.join(base, k) for k in ("capture", "board", "switches")}
    for rows, seen in zip(feeds, polls):
        for name, part in (("live_timing", rows), ("session_status", seen)):
            part.coalesce(1).write.mode("append").parquet(os.path.join(tables, f"{name}.parquet"))
        feed._run(feed.start_capture(spark, tables, out["capture"], base + "/c1"), base + "/c1")
        feed._run(feed.start_switches(spark, tables, out["switches"], base + "/c2"), base + "/c2")
        feed._run(feed.start_board(spark, tables, out["board"], base + "/c3"), base + "/c3")
    got = spark.read.parquet(out["capture"]).select(*live.CAPTURE_COLUMNS)
    want = live.live_timing_rows(t.live_timing, t.session_status)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    assert _rows(feed.read_switches(spark, out["switches"]), feed.SWITCH_COLUMNS) == _rows(
        feed.switches_batch(t.session_status, t.meetings), feed.SWITCH_COLUMNS)
    updates = feed.board_updates(t.live_timing, t.session_status)
    want = _rows(feed._latest(updates), feed.BOARD_COLUMNS)
    assert _rows(spark.read.parquet(out["board"]), feed.BOARD_COLUMNS) == want
    merged = os.path.join(base, "merged")
    for part in (updates.limit(0), updates):
        feed.merge_board(spark, part, merged)
    assert _rows(spark.read.parquet(merged), feed.BOARD_COLUMNS) == want


def test_board_and_capture_take_polls_that_land_after_the_last_feed_row(spark, sf_dir):
    from pyspark.sql import functions as F
    base = tempfile.mkdtemp(prefix="late-polls-")
    tables, board = os.path.join(base, "tables"), os.path.join(base, "board")
    t = Tables(spark, sf_dir)
    t.live_timing.write.parquet(os.path.join(tables, "live_timing.parquet"))
    early = F.pmod(F.xxhash64("poll_id"), F.lit(3)) == 0
    for part in (t.session_status.filter(early), t.session_status.filter(~early)):
        part.write.mode("append").parquet(os.path.join(tables, "session_status.parquet"))
        feed._run(feed.start_board(spark, tables, board, base + "/ckpt"), base + "/ckpt")
        feed._run(feed.start_capture(spark, tables, base + "/capture", base + "/c"), base + "/c")
    got = spark.read.parquet(base + "/capture").select(*live.CAPTURE_COLUMNS)
    want = live.live_timing_rows(t.live_timing, t.session_status)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    want = feed._latest(feed.board_updates(t.live_timing, t.session_status))
    assert _rows(spark.read.parquet(board), feed.BOARD_COLUMNS) == _rows(want, feed.BOARD_COLUMNS)


def test_capture_shuffles_the_feed_once(spark, sf_dir, capsys):
    t = Tables(spark, sf_dir)
    sizes = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = [spark.conf.get(size, None) for size in sizes]
    for size in sizes:
        spark.conf.set(size, -1)
    try:
        feed.distinct_captured(t.live_timing, t.session_status).explain()
    finally:
        for size, value in zip(sizes, before):
            spark.conf.unset(size) if value is None else spark.conf.set(size, value)
    # One for the feed and one for the polls.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_board_reads_a_batch_once(spark, sf_dir):
    from pyspark.sql import functions as F
    t = Tables(spark, sf_dir)
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def seen(poll):
        read.add(1)
        return poll

    updates = feed.board_updates(t.live_timing, t.session_status)
    path = os.path.join(tempfile.mkdtemp(prefix="board-"), "board")
    feed.merge_board(spark, updates.withColumn("poll_id", seen("poll_id")), path)
    assert read.value == updates.count()
