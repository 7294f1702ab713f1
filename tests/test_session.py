"""Stored intermediate tables: kept by default, deleted at the end of a block that asks for it."""

import os
from urllib.parse import urlparse

import pytest

from ratecraft.session import materialize, temporary_tables


def _folder(table):
    return os.path.dirname(urlparse(table.inputFiles()[0]).path)


def test_tables_stored_inside_the_block_are_deleted_at_its_end(spark, tmp_path):
    before = _folder(materialize(spark.range(3)))
    with temporary_tables(spark):
        table = materialize(spark.range(5))
        inside = _folder(table)
        with temporary_tables(spark):
            nested = _folder(materialize(spark.range(2)))
        assert os.path.exists(inside) and not os.path.exists(nested)
        table.write.parquet(str(tmp_path / "result"))
    after = _folder(materialize(spark.range(3)))
    assert os.path.exists(before) and os.path.exists(after) and not os.path.exists(inside)
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5


def test_tables_are_deleted_when_the_block_fails(spark):
    with pytest.raises(ValueError, match="made up"), temporary_tables(spark):
        folder = _folder(materialize(spark.range(1)))
        raise ValueError("made up for the test")
    assert not os.path.exists(folder)
