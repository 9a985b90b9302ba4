"""Cluster compatibility tests for jobs, limited to what can be simulated on one machine."""

import subprocess
import sys

import pytest

from tests.support import collect_sorted_tuples
from tourcube.jobs import all_jobs

JOBS = all_jobs()

# Runs jobs in a process whose Python workers cannot import the package.
SCRIPT = """
import sys

package_folder, data_dir, *names = sys.argv[1:]
sys.path.insert(0, package_folder)

from tourcube.jobs import all_jobs
from tourcube.session import session_builder

spark = session_builder().master("local[2]").getOrCreate()
print("rows:", *(bool(all_jobs()[name](spark, data_dir).count()) for name in names))
"""


def simulate_shuffle_loss(spark) -> None:
    """Unregister all shuffle outputs, as Spark does for a lost worker node."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    host = spark_env.blockManager().blockManagerId().host()
    spark_env.mapOutputTracker().removeOutputsOnHost(host)


@pytest.mark.parametrize(
    "name",
    [
        "anomalous_quarters",
        "cluster_accommodation_mix",
        "stratified_cell_sample",
        "territory_ancestry",
        "tourist_intensity",
        "withheld_cell_audit",
    ],
)
def test_multi_pass_job_does_not_depend_on_executor_state(spark, sample_dir, name):
    result_df = JOBS[name](spark, sample_dir)
    expected_rows = collect_sorted_tuples(result_df)
    simulate_shuffle_loss(spark)
    assert not spark._jsc.getPersistentRDDs()
    assert expected_rows and collect_sorted_tuples(result_df) == expected_rows
