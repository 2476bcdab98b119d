"""Tests for helpers that use or modify the caller's SparkSession."""

from pyspark.sql import SparkSession

import pytest

from worklens.session import (
    SHUFFLE_PARTITIONS,
    create_isolated_session,
    session_defaults,
    scale_shuffle_partitions,
)
from worklens.sources.files import Files


def test_session_defaults_respect_existing_config_and_revert_on_exit(spark):
    with session_defaults(
        spark, {"spark.sql.shuffle.partitions": "3", "worklens.trial": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("worklens.trial") == "on"
    assert spark.conf.get("worklens.trial", None) is None


def test_isolated_session_inherits_config_but_not_temp_views(spark):
    SparkSession.builder.config("spark.executor.memory", "2g").getOrCreate()
    spark.range(1).createOrReplaceTempView("left_over")
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        isolated_session = create_isolated_session(spark)
    assert isolated_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert not isolated_session.catalog.dropTempView("left_over")
    assert spark.catalog.dropTempView("left_over")


@pytest.mark.parametrize(
    "input_bytes, expected", [(0, None), (2**40, 8192), (2**47, 65_536)]
)
def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, input_bytes, expected
):
    with scale_shuffle_partitions(spark, input_bytes):
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "8"
    unconfigured_session = spark.newSession()
    unconfigured_session.conf.unset(SHUFFLE_PARTITIONS)
    with scale_shuffle_partitions(unconfigured_session, input_bytes):
        num_partitions = int(unconfigured_session.conf.get(SHUFFLE_PARTITIONS))
    assert num_partitions == (expected or spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize(
    "name, expected", [("", 7), ("a/one", 3), ("a/t*", 4), ("absent", 0)]
)
def test_input_size_sums_all_matching_files(spark, tmp_path, name, expected):
    (tmp_path / "a").mkdir()
    (tmp_path / "a/one").write_text("123")
    (tmp_path / "a/two").write_text("1234")
    assert Files(spark, tmp_path).size(str(tmp_path / name)) == expected
