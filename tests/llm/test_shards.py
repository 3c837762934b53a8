"""Tests for task output paths. All hosts and buckets are fictional."""

import pytest

from tillhouse.llm.shards import to_arrow_uri


@pytest.mark.parametrize(
    "hadoop, arrow",
    [
        ("s3a://corpus/tokens", "s3://corpus/tokens"),
        ("s3://corpus/s3a:b", "s3://corpus/s3a:b"),
        ("hdfs://host:8020/my tokens/50%", "hdfs://host:8020/my%20tokens/50%25"),
        ("file:/data/a#b?", "file:/data/a%23b%3F"),
    ],
)
def test_converts_hadoop_path_to_arrow_uri(hadoop, arrow):
    assert to_arrow_uri(hadoop) == arrow
