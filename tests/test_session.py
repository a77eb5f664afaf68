"""Session helpers: the shared folder and staged tables."""

from __future__ import annotations

from topicpulse.session import shared_dir, staged


def test_staged_writes_under_the_shared_folder_and_reads_back(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    out = staged(spark, df, "staged_check")
    assert sorted(out.collect(), key=repr) == sorted(df.collect(), key=repr)
    files = out.inputFiles()
    assert files and all(f.split(":", 1)[-1].lstrip("/").startswith(shared_dir(spark).lstrip("/")) for f in files)
