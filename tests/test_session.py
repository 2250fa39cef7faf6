"""Shuffle settings grow with the input and never fall below the core count."""

from __future__ import annotations

from data_folders import data_dir

from anchorage.session import PARTITION_BYTES, input_bytes, scale_settings


def test_small_input_keeps_a_partition_per_core_pair():
    assert scale_settings(10_000, 8)["spark.sql.shuffle.partitions"] == "16"


def test_large_input_gets_partitions_of_the_target_size():
    hundred_tb = 100 * 1024 ** 4
    parts = int(scale_settings(hundred_tb, 8000)["spark.sql.shuffle.partitions"])
    assert parts * PARTITION_BYTES >= hundred_tb * 4
    assert scale_settings(hundred_tb, 8000)["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_input_size_is_read_from_the_file_system(spark):
    assert input_bytes(spark, data_dir("sf0.001")) > 100_000
