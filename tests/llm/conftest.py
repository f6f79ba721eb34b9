"""Spark configuration fixtures for the corpus operator tests."""

import pytest

from foldsmith import settings
from foldsmith.llm import census, exact_dedup, jaccard, repeats

# Low thresholds let a few hundred documents exercise the code paths intended for billions.
FORCE_DISTRIBUTED_CONF = {
    settings.BROADCAST_BYTES: 0,
    settings.ROWS_PER_RANGE: 20,
    census.GROUP_BYTES: 30_000,
    census.FAN_OUT: 3,
    repeats.ANCHOR_LIMIT: 4,
    repeats.SHARD_BYTES: 5_000,
    jaccard.SETS_PER_SALT: 2,
    exact_dedup.KEYS_PER_FILTER: 5,
}


@pytest.fixture(params=["default_limits", "low_limits"])
def any_limits(request, spark):
    """Run a test with the default thresholds, then with low ones that force the distributed code paths."""
    overrides = FORCE_DISTRIBUTED_CONF if request.param == "low_limits" else {}
    for setting, value in overrides.items():
        spark.conf.set(setting.key, value)
    yield
    for setting in overrides:
        spark.conf.unset(setting.key)
