"""The command line lists every job and runs one."""

from keelson.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"train_tuned_tree", "score_unlabelled", "stream_ingest_boarding", "ingest_manifest_csv"} <= listed
    assert listed == set(jobs())
    assert len(listed) == 57


def test_runs_a_job(spark, sf0001, capsys):
    assert main(["label_balance", sf0001, "--show", "1"]) == 0
    assert "n_unlabelled" in capsys.readouterr().out
