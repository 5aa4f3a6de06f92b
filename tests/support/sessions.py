"""Shared Spark session configuration for tests."""

from tillbook.operators.skew import HOT_KEY_SETTING

# Force large-table query plans on small inputs: disable automatic broadcast joins and AQE partition coalescing,
# and lower the hot key threshold to trigger skew handling.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_SETTING: "5",
}
