"""Alerts are raised as the clock of the stream moves on, over stops and restarts."""

import datetime

from keelson.streaming import no_shows
from keelson.streaming.boarding import feed_stream


def at(minute):
    return datetime.datetime(2026, 4, 10, 6) + datetime.timedelta(minutes=minute)


def test_alerts_over_several_runs(spark, tmp_path):
    bookings = spark.createDataFrame([(i, at(10 * i)) for i in range(1, 7)], "id bigint, due_at timestamp")
    feed, folder = str(tmp_path / "feed"), str(tmp_path / "watch")
    seen = []
    # Deliveries of three files: 1 arrives in time, 2 late, 3 in time but read late, 4 exactly in time, 5 never.
    for rows in ([(1, at(5)), (9, at(25))], [(2, at(41)), (3, at(29)), (2, at(45))], [(4, at(40)), (4, at(70)), (9, at(60))], []):
        spark.createDataFrame(rows, "id bigint, received_at timestamp").coalesce(1).write.mode("append").parquet(feed)
        no_shows.watch(feed_stream(spark, feed, max_files_per_trigger=1), bookings, folder, "id")
        found = no_shows.alerts(spark, folder, bookings, "id").orderBy("id").collect()
        seen.append([(r.id, r.arrived_at and r.arrived_at - at(0)) for r in found])
        assert all(r.due_at == at(10 * r.id) for r in found)
    late = (2, datetime.timedelta(minutes=41))
    assert seen == [[(2, None)], [late, (4, None)], [late, (5, None)], [late, (5, None)]]


def test_nothing_read_yet(spark, tmp_path):
    bookings = spark.createDataFrame([(1, at(0))], "id bigint, due_at timestamp")
    assert no_shows.alerts(spark, str(tmp_path / "none"), bookings, "id").count() == 0
