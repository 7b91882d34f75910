"""Tests for resuming a multi-stage pipeline after a failure."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, get_file_mtimes
from wattloom.llm.stages import (
    ensure_input_manifest,
    fingerprint_files,
    run_stages,
    resolve_stage_folder,
)


def test_resume_reruns_only_the_failed_stage(spark, tmp_path):
    input_df = spark.range(6)
    output_dir = str(tmp_path)
    evens_stage = mock.Mock(side_effect=lambda _, df, __: df.where("id % 2 = 0"))

    def make_doubling_stage(limit: int):
        return lambda _, df, __: df.where(
            F.assert_true(df.id < limit, "stopped").isNull()
        ).select(df.id * 2)

    with pytest.raises(Exception, match="stopped"):
        run_stages(
            input_df,
            [("evens", evens_stage), ("doubled", make_doubling_stage(3))],
            "",
            output_dir,
        )
    (tmp_path / "doubled" / "part-0.parquet").write_bytes(
        b"half a file, made up for the test"
    )
    mtimes = get_file_mtimes(tmp_path / "evens")
    assert row_multiset(
        run_stages(
            input_df,
            [("evens", evens_stage), ("doubled", make_doubling_stage(9))],
            "",
            output_dir,
        )
    ) == row_multiset([(0,), (4,), (8,)])
    assert evens_stage.call_count == 1 and get_file_mtimes(tmp_path / "evens") == mtimes
    assert (
        resolve_stage_folder(spark, output_dir, "doubled") == f"{output_dir}/doubled.1"
    )
    assert (tmp_path / "doubled" / "part-0.parquet").exists()


def test_input_manifest_rejects_changed_inputs(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")

    def ensure_manifest(path: str) -> None:
        ensure_input_manifest(
            spark,
            path,
            {
                "documents": fingerprint_files(spark.read.parquet(input_dir)),
                "stages": ["a"],
            },
        )

    spark.range(2).write.parquet(input_dir)
    ensure_manifest(output_dir)
    ensure_manifest(output_dir)
    with pytest.raises(FileExistsError):
        ensure_manifest(input_dir)
    spark.range(2).write.parquet(input_dir, "append")
    with pytest.raises(ValueError, match="other documents;"):
        ensure_manifest(output_dir)
