"""Test that storing tables leaves the session configuration unchanged."""

from seesaw.llm.frames import store
from seesaw.workspace import map_concurrently


def test_concurrent_writes_restore_session_settings(spark):
    config_key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    original_value = spark.conf.get(config_key)
    tables = map_concurrently(
        spark,
        lambda size: store(spark.range(size)),
        [10**exponent for exponent in range(7)],
    )
    assert tables[-1].count() == 10**6 and spark.conf.get(config_key) == original_value
