"""Tests that task output files are written atomically across retries and concurrent attempts."""

from __future__ import annotations

import pytest

from signalloom.llm.task_files import (
    created,
    listed,
    create_empty_folder,
    open_input_stream,
)
from tests.building import collect_rows


def read_file_contents(spark, directory) -> list[bytes]:
    contents = []
    for (path,) in collect_rows(listed(spark, str(directory), "*")):
        with open_input_stream(path) as stream:
            contents.append(stream.read())
    return contents


def test_failed_attempt_leaves_no_visible_file_and_retry_succeeds(spark, tmp_path):
    with pytest.raises(ConnectionError), created(str(tmp_path), "part") as stream:
        stream.write(b"half")
        raise ConnectionError("the executor is gone")
    assert read_file_contents(spark, tmp_path) == []
    with created(str(tmp_path), "part") as stream:
        stream.write(b"whole")
    assert read_file_contents(spark, tmp_path) == [b"whole"]


def test_concurrent_attempts_produce_one_complete_file(spark, tmp_path):
    with created(tmp_path.as_uri(), "part") as slow_stream:
        slow_stream.write(b"wh")
        with created(tmp_path.as_uri(), "part") as fast_stream:
            fast_stream.write(b"whole")
        assert read_file_contents(spark, tmp_path) == [b"whole"]
        slow_stream.write(b"ole")
    assert read_file_contents(spark, tmp_path) == [b"whole"]


def test_rejects_non_empty_directory_without_modifying_it(spark, tmp_path):
    (tmp_path / "part").write_bytes(b"old")
    with pytest.raises(FileExistsError):
        create_empty_folder(spark, str(tmp_path))
    assert read_file_contents(spark, tmp_path) == [b"old"]
