"""Full refresh pipeline: five steps in a fixed order, each overwriting its own output."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tourcube.concurrency import map_concurrently, run_concurrently
from tourcube.datasets import DATASETS
from tourcube.jobs import job
from tourcube.operators.totals import union_by_name, tag
from tourcube.plans.ingest import ingest, ingest_code_lists, read_landed
from tourcube.plans.lake import publish
from tourcube.plans.load import load
from tourcube.plans.marts import summarize_quarters
from tourcube.plans.models import DASHBOARD_MARTS, build_models, model_report
from tourcube.plans.transform import read_by_year, transform
from tourcube.plans.workspace import Workspace
from tourcube.storage import Journal

log = logging.getLogger(__name__)

STEPS = ("ingest", "transform", "upload", "load", "models")


@dataclass(frozen=True)
class Refresh:
    """Pipeline that refreshes a workspace from a source directory.

    Progress is recorded in a journal in the workspace, so any process can resume a failed run.
    Only the `ingest` step requires `data_dir`.
    """

    space: Workspace
    data_dir: str | None = None
    backup_dir: str | None = None

    def ingest(self) -> None:
        """Land the sources as CSV, falling back to the backup for any source that fails."""
        if self.data_dir is None:
            raise ValueError("Step ingest needs a source folder")
        run_concurrently(
            self.space.spark,
            lambda: self._for_each_dataset(ingest, self.data_dir, self.backup_dir),
            lambda: ingest_code_lists(self.space, self.data_dir),
        )

    def transform(self) -> None:
        """Clean the landed CSV and write it as Parquet, partitioned by year."""
        self._for_each_dataset(transform)

    def upload(self) -> None:
        """Publish the CSV and Parquet files to the lake's raw and processed zones."""
        self._for_each_dataset(publish)

    def load(self) -> None:
        """Overwrite the warehouse's raw tables with the lake's Parquet files."""
        self._for_each_dataset(load)

    def models(self) -> None:
        """Build the staging views, mart tables and code list tables."""
        build_models(self.space, for_all_reports=True)

    def run_step(self, step: str) -> None:
        """Run a single step. Failures are logged with the step name and re-raised."""
        if step not in STEPS:
            raise ValueError(
                f"Unknown step '{step}'. The steps are: {', '.join(STEPS)}"
            )
        log.info("Step %s started", step)
        try:
            getattr(self, step)()
        except Exception as exc:
            log.error("Step %s failed: %.300s", step, exc)
            raise
        log.info("Step %s finished", step)

    def run(self, resume: bool = False) -> None:
        """Run the steps in order, stopping at the first failure.

        With `resume`, steps completed by an interrupted refresh are skipped and their outputs are
        left unchanged. If the last refresh completed, a new one starts regardless of `resume`.
        """
        last_entry = self._journal.latest() or {"run": 0, "finished": {}}
        run_number = last_entry["run"] + 1
        was_interrupted = len(last_entry["finished"]) < len(STEPS)
        finished = last_entry["finished"] if resume and was_interrupted else {}
        self._journal.append({"run": run_number, "finished": finished})
        for step in STEPS:
            if step not in finished:
                self.run_step(step)
                finished[step] = run_number
                self._journal.append({"run": run_number, "finished": finished})

    def finished_steps(self) -> dict[str, int]:
        """Map each finished step of the latest refresh to the run number that completed it."""
        return (self._journal.latest() or {}).get("finished", {})

    def output_report(self) -> DataFrame:
        """Report each finished step's output row counts and the run that completed it."""
        finished = self.finished_steps()
        if not finished:
            raise FileNotFoundError(f"No step has finished in {self.space.root}")

        def summarize(step: str) -> DataFrame:
            return tag(
                self._output_rows(step), step=step, finished_in_run=finished[step]
            )

        report_df = union_by_name(
            map_concurrently(self.space.spark, list(finished), summarize)
        )
        return report_df.select("step", "output_name", "finished_in_run", "row_count")

    @property
    def _journal(self) -> Journal:
        return Journal(self.space.spark, f"{self.space.root}/journal")

    def _for_each_dataset(self, action: Callable[..., object], *args: object) -> None:
        map_concurrently(
            self.space.spark,
            DATASETS,
            lambda dataset: action(self.space, dataset, *args),
        )

    def _output_rows(self, step: str) -> DataFrame:
        space = self.space
        if step == "models":
            return model_report(space).selectExpr("model AS output_name", "row_count")
        read_output = {
            "ingest": lambda dataset: read_landed(space, dataset),
            "transform": lambda dataset: read_by_year(
                space.spark, space.cleaned(dataset)
            ),
            "upload": lambda dataset: read_by_year(
                space.spark, space.processed_zone(dataset)
            ),
            "load": lambda dataset: space.raw_table(dataset).read(),
        }[step]
        return union_by_name(
            tag(
                read_output(dataset).selectExpr("count(*) AS row_count"),
                output_name=dataset.name,
            )
            for dataset in DATASETS
        )


@job
def quarterly_full_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh all datasets end to end and report mart row counts and tourist totals by quarter."""
    space = Workspace.at(spark, root)
    Refresh(space, data_dir).run()
    return union_by_name(
        tag(summarize_quarters(mart.table(space).read()), mart=mart.name)
        for mart in DASHBOARD_MARTS
    )
