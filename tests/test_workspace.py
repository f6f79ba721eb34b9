"""Tests for the Spark session settings used to manage intermediate results."""

from foldsmith.workspace import SHUFFLE_CLEANUP_SETTING, releasing_shuffles


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    first = releasing_shuffles(spark)
    second = releasing_shuffles(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
