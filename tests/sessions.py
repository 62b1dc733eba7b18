"""SparkSession helpers for running many small test jobs quickly."""

from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from ordermart.scratch import CHECKPOINT_SETTING
from ordermart.session import build_session


def create_test_session(checkpoint_dir: Path) -> SparkSession:
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone far from UTC with daylight saving to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    if spark.conf.get(CHECKPOINT_SETTING, None) is None:
        spark.conf.set(CHECKPOINT_SETTING, str(checkpoint_dir))
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def get_selected_param_values(request, param_name: str) -> list:
    """Return a parameter's values across the module's selected tests, so their jobs can be submitted early."""
    cases = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    return [
        case.callspec.params[param_name]
        for case in cases
        if param_name in case.callspec.params
    ]
