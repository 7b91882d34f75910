"""Tests for unpacking archived feed files into a landing directory."""

import pytest

from wattloom.sources.landing import unpack_archive


def test_writes_one_file_per_partition_without_sidecar_files(table, tmp_path):
    rows = [(1, "\ufeffa,\u00f4\r\n1,2"), (-2, ""), (3, "b"), (3, "b"), (4, None)]
    archive_df = table("file_id bigint, csv_text string", rows)
    landing_dir = tmp_path / "landing 1%"
    unpack_archive(archive_df, str(landing_dir))
    assert sorted(
        (path.parent.name, path.read_bytes())
        for path in landing_dir.rglob("*")
        if path.is_file()
    ) == [
        ("file_id=-2", b"\n"),
        ("file_id=1", "\ufeffa,\u00f4\r\n1,2\n".encode()),
        ("file_id=3", b"b\nb\n"),
        ("file_id=4", b"\n"),
    ]
    with pytest.raises(FileExistsError):
        unpack_archive(archive_df, str(landing_dir))
