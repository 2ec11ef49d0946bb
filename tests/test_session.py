"""Session settings and the shared work folder."""

from reelcart.session import build_session, work_dir


def test_work_dir_uses_the_configured_checkpoint_folder(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    first, second = work_dir(spark, "x"), work_dir(spark, "x")
    assert first.startswith(base.rstrip("/") + "/x-") and first != second


def test_build_session_keeps_an_existing_checkpoint_folder(spark, scratch):
    before = spark.conf.get("spark.checkpoint.dir")
    again = build_session("again", checkpoint_dir=scratch)
    assert again.conf.get("spark.checkpoint.dir") == before
    assert again.conf.get("spark.sql.session.timeZone") == "UTC"
    assert again.conf.get("spark.sql.ansi.enabled") == "true"


def test_checkpoint_folder_is_known_to_the_context(spark):
    from reelcart.session import ensure_checkpoint_dir

    folder = ensure_checkpoint_dir(spark)
    assert folder and spark.sparkContext.getCheckpointDir() == folder
