"""Tests for reading many small input files."""

from wattloom.sources.landing import TextFiles


def test_small_files_are_packed_into_one_partition(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    for i in range(200):
        (tmp_path / f"{i}.csv").write_text("a\n")
    lines_df = TextFiles.open(session, str(tmp_path)).lines()
    assert (lines_df.rdd.getNumPartitions(), lines_df.count()) == (1, 200)
