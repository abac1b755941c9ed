"""Live snapshots read as they come. All snapshots are made up for the tests."""

import json
import os
import tempfile

from paddock.streaming import snapshots
from paddock.streaming.feed import _run


def served(poll, cars, status="Ongoing"):
    return json.dumps({"poll_id": poll, "polled_at": f"2024-05-05T13:{poll:02d}:00.000250Z",
                       "circuit_short_name": "x", "session_name": "Race", "year": 2024,
                       "meeting_key": 1, "session_key": 2, "status": status,
                       "cars": [{"poll_id": poll, "meeting_key": 1, "session_key": 2,
                                 "driver_number": number, "last_lap_time": lap,
                                 "gap_to_leader": gap, "in_pit": False,
                                 "received_at": "2024-05-05T13:59:00Z"}
                                for number, lap, gap in cars]})


def parse(spark, *lines, first_poll=None):
    return snapshots.snapshot_rows(spark.createDataFrame([(x,) for x in lines], "value string"),
                                   first_poll).collect()


def test_typed_values_and_other_forms(spark):
    texts = [("1:31.042", None), ("1:31.04", "+75.300"), (None, "+1 LAP"), ("", "+12 LAPS"),
             ("1:31.042\n", "+75.300\n"), ("x1:31.042", "75.300"), ("0:59.999", "+" + "9" * 30 + ".000"),
             ("12:00.000", "+0.001")]
    got = {r.driver_number: (r.last_lap_ms, r.gap_ms, r.laps_down) for r in
           parse(spark, served(3, [(f" {i}", *t) for i, t in enumerate(texts)]))}
    assert [got[f" {i}"] for i in range(len(texts))] == [
        (91042, None, None), (None, 75300, None), (None, None, 1), (None, None, 12),
        (None, None, None), (None, None, None), (59999, None, None), (720000, 1, None)]


def test_gate_repeats_and_first_poll(spark):
    car = ("4", "1:31.042", None)
    lines = [served(1, [car]), served(2, [car, car, ("5", None, None)], " ONGOING\t"),
             served(3, [car], "Finished"), served(4, []), served(5, [car], None), " "]
    assert sorted((r.poll_id, r.driver_number) for r in parse(spark, *lines)) == [
        (1, "4"), (2, "4"), (2, "5")]
    assert {r.poll_id for r in parse(spark, *lines, first_poll=2)} == {2}
    assert parse(spark, lines[0])[0].polled_at.microsecond == 250


def test_broken_documents_are_reported(spark):
    broken = [served(1, [("4", None, None)])[:-9], "{}", "[]", "7", "no json",
              '{"poll_id": "x", "status": "Ongoing"}']
    rows = parse(spark, *broken, served(2, [("4", None, None)]))
    assert sorted(r.document for r in rows if not r.readable) == sorted(broken)
    assert [r.poll_id for r in rows if r.readable] == [2]
    odd = served(2, [("4", None, None)]).replace("2024-05-05T13:02", "soon")
    assert [(r.readable, r.polled_at) for r in parse(spark, odd)] == [(True, None)]


def test_restarts_and_late_files_lose_and_repeat_nothing(spark):
    base = tempfile.mkdtemp(prefix="snapshots-")
    folder, out, checkpoint = (os.path.join(base, k) for k in ("served", "out", "checkpoint"))
    assert snapshots.read_snapshots(spark, out).count() == 0
    os.mkdir(folder)
    for poll in (7, 9, 8, 3):  # polls 8 and 3 land late
        with open(f"{folder}/{poll}.json", "w") as file:
            file.write(served(poll, [("4", None, None), ("5", None, None)]) + "\n{broken")
        for _ in range(2):
            _run(snapshots.start_snapshots(spark, folder, out, checkpoint), checkpoint)
    got = sorted(r.poll_id for r in snapshots.read_snapshots(spark, out).collect())
    assert got == [3, 3, 7, 7, 8, 8, 9, 9]
    assert snapshots.unreadable_snapshots(spark, out).count() == 4
    again = os.path.join(base, "again")
    _run(snapshots.start_snapshots(spark, folder, again, again + "-checkpoint", first_poll=8),
         again + "-checkpoint")
    assert {r.poll_id for r in snapshots.read_snapshots(spark, again).collect()} == {8, 9}


def test_rows_are_written_as_they_come(spark):
    base = tempfile.mkdtemp(prefix="in-order-")
    os.makedirs(f"{base}/served")
    with open(f"{base}/served/a.txt", "w") as fh:
        fh.write("\n".join([served(1, [("4", None, None)]), "{broken", served(2, [("5", None, None)])]))
    _run(snapshots.start_snapshots(spark, f"{base}/served", f"{base}/out", f"{base}/checkpoint"),
         f"{base}/checkpoint")
    # Sorting a large file's rows before they are written would need disk.
    assert [r.readable for r in spark.read.parquet(f"{base}/out").collect()] == [True, False, True]
