"""The command-line runner lists, prints and writes jobs."""

import os

from reelcart import cli


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    names = [line.split()[0] for line in lines]
    assert "monthly_revenue" in names and "views_per_user_stream" in names and len(names) >= 60
    assert all(len(line.split()) > 1 for line in lines)


def test_writes_a_job_result(spark, sf_small, scratch):
    out = os.path.join(scratch, "monthly_revenue")
    assert cli.main(["monthly_revenue", sf_small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 12
    csv_out = os.path.join(scratch, "multi_genre_movies")
    assert cli.main(["multi_genre_movies", sf_small, "--output", csv_out, "--format", "csv"]) == 0
    assert spark.read.option("header", True).csv(csv_out).count() > 0


def test_prints_a_job_result(spark, sf_small, capsys):
    assert cli.main(["top_keywords", sf_small, "--rows", "3"]) == 0
    assert "keyword_word" in capsys.readouterr().out
