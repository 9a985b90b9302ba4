"""Tests that user-supplied Spark settings take precedence over the recommended defaults."""

import os
import subprocess
import sys
from contextlib import ExitStack
from pathlib import Path

import pyspark

from tests.support import session_settings
from tourcube.session import default_settings

SCRIPT = """
from tourcube.session import session_builder

conf = session_builder().getOrCreate().conf
print("settings:", conf.get("spark.sql.files.openCostInBytes"), conf.get("spark.ui.enabled"))
"""


def test_spark_submit_conf_overrides_defaults(tmp_path):
    (tmp_path / "job.py").write_text(SCRIPT)
    submit_cmd = [
        Path(pyspark.__file__).parent / "bin" / "spark-submit",
        "--master",
        "local[1]",
    ]
    env_overrides = {
        "PYTHONPATH": str(Path(__file__).parents[1]),
        "PYSPARK_PYTHON": sys.executable,
    }
    result = subprocess.run(
        [
            *submit_cmd,
            "--conf",
            "spark.sql.files.openCostInBytes=7m",
            tmp_path / "job.py",
        ],
        env=os.environ | env_overrides,
        capture_output=True,
        text=True,
        timeout=120,
    )
    assert "settings: 7m false" in result.stdout, result.stderr


def test_defaults_apply_only_to_unset_keys_and_reset_on_exit(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_settings(spark, {user_key: "5"}):
        with default_settings(spark, {user_key: "9", unset_key: "9"}):
            assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("5", "9")
        assert (spark.conf.get(user_key), spark.conf.get(unset_key, None)) == (
            "5",
            None,
        )


def test_default_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as first_context:
        first_context.enter_context(default_settings(spark, {key: "9"}))
        with default_settings(spark, {key: "9"}):
            first_context.close()
            assert spark.conf.get(key) == "9"
    assert spark.conf.get(key, None) is None
