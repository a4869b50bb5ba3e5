"""Tests for Spark session configuration."""

import pytest

from tillcast.session import SQL_DEFAULTS, build_session, session_settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
UNSET_CONF_KEY = "spark.sql.files.maxRecordsPerFile"


def test_defaults_do_not_override_user_settings(spark):
    assert (
        spark.conf.get(BROADCAST_THRESHOLD_KEY) == SQL_DEFAULTS[BROADCAST_THRESHOLD_KEY]
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "7m"}):
        assert build_session().conf.get(BROADCAST_THRESHOLD_KEY) == "7m"


def test_settings_are_restored_after_exception(spark):
    with pytest.raises(RuntimeError, match="stop"), session_settings(
        spark, {BROADCAST_THRESHOLD_KEY: "7m", UNSET_CONF_KEY: "7"}
    ):
        raise RuntimeError("stop")
    assert (
        spark.conf.get(BROADCAST_THRESHOLD_KEY),
        spark.conf.get(UNSET_CONF_KEY, None),
    ) == (SQL_DEFAULTS[BROADCAST_THRESHOLD_KEY], None)
