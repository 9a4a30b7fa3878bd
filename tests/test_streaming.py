"""The boarding stream keeps one record per passenger across restarts and replays."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keelson.plans.spec import PASSENGERS
from keelson.streaming import boarding
from keelson.streaming.first_records import earliest_per_key
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def feed(spark, odd):
    return spark.read.parquet(f"{odd}/boarding_feed.parquet")


def _write_chunks(feed, folder, n):
    """Split the feed in delivery order into ``n`` files, as they would land over time."""
    ordered = feed.withColumn("__chunk", F.ntile(n).over(Window.orderBy("received_at", "delivery_id")))
    for i in range(1, n + 1):
        ordered.where(F.col("__chunk") == i).drop("__chunk").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def test_earliest_per_key_on_ties(spark):
    df = spark.createDataFrame([(1, 10, 5), (1, 9, 5), (1, 8, 6), (2, 1, 1)], "k int, d int, t int")
    got = sorted(tuple(r) for r in earliest_per_key(df, "k", ["t", "d"]).collect())
    assert got == [(1, 9, 5), (2, 1, 1)]


@pytest.mark.parametrize("order", [(1, 2, 3, 4), (4, 3, 2, 1)])
def test_restart_and_replay_give_the_batch_result(spark, feed, tmp_path, order):
    src = tmp_path / "landing"
    staged = tmp_path / "staged"
    _write_chunks(feed, str(staged), 4)
    os.makedirs(src)
    out = tmp_path / "out"

    def run(*steps):
        for i in steps:
            for f in os.listdir(staged / f"part-{i:03d}"):
                if f.endswith(".parquet"):
                    os.link(staged / f"part-{i:03d}" / f, src / f"part-{i:03d}.parquet")
        return boarding.ingest(boarding.feed_stream(spark, str(src), max_files_per_trigger=1), str(out), PASSENGERS)

    run(order[0])
    run(order[1])
    # Forget that the last batch was committed, as if the job stopped right after writing it.
    commits = out / "checkpoint" / "commits"
    last = max((c for c in os.listdir(commits) if c.isdigit()), key=int)
    os.remove(commits / last)
    if os.path.exists(commits / f".{last}.crc"):
        os.remove(commits / f".{last}.crc")
    got = run(*order[2:]).select(*feed.columns)
    want = boarding.kept_records(feed, PASSENGERS)
    assert rows_of(tuple(r) for r in got.collect()) == rows_of(tuple(r) for r in want.collect())


def test_registered_job_goes_on_with_new_files(spark, feed, tmp_path):
    from keelson.plans import catalog

    folder = tmp_path / "boarding_feed.parquet"
    _write_chunks(feed, str(tmp_path / "staged"), 2)
    os.makedirs(folder)
    for i in (2, 1):
        for f in os.listdir(tmp_path / "staged" / f"part-{i:03d}"):
            if f.endswith(".parquet"):
                os.link(tmp_path / "staged" / f"part-{i:03d}" / f, folder / f"part-{i}.parquet")
        got = catalog.stream_ingest_boarding(spark, str(tmp_path))
        want = boarding.kept_records(spark.read.parquet(str(folder)), PASSENGERS)
        assert rows_of(tuple(r) for r in got.collect()) == rows_of(tuple(r) for r in want.select(*got.columns).collect())


def test_stream_scores_equal_batch_scores(spark, sf0001):
    from keelson.plans import catalog, stages
    from keelson.plans.manifests import Manifests, tuned_model

    streamed = catalog.stream_score_boarding(spark, sf0001)
    m = Manifests(spark, sf0001)
    kept = boarding.kept_records(m.table("boarding_feed"), PASSENGERS)
    batch = stages.score(stages.clean(kept, PASSENGERS), tuned_model(m).load(), PASSENGERS)
    joined = streamed.join(batch.withColumnRenamed("Survived", "batch"), "PassengerId")
    assert joined.count() == streamed.count() == kept.count()
    assert joined.where(F.col("Survived") != F.col("batch")).count() == 0
