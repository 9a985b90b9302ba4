"""Storage paths and catalog namespaces for each layer of the refresh pipeline."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tourcube import storage
from tourcube.datasets import Dataset
from tourcube.scratch import resolve_output_root
from tourcube.sinks.catalog import MonthlyTable, Namespace

# Catalog namespace for each warehouse layer, and the fallback for unconfigured layers.
NAMESPACES = {
    "raw": "tourism_raw",
    "staging": "tourism_staging",
    "mart": "tourism_mart",
}
DEFAULT_NAMESPACE = "tourism_staging"


@dataclass(frozen=True)
class Workspace:
    """Output paths under `root` and catalog namespaces for one deployment.

    The data lake's raw and processed zones can each use a separate location, such as a dedicated
    bucket. Workspaces that share a catalog and namespaces can run sequentially, each reading its
    own tables. Concurrent runs require different namespaces.
    """

    spark: SparkSession
    root: str
    namespaces: Mapping[str, str | None] = field(default_factory=lambda: NAMESPACES)
    raw_lake: str | None = None
    processed_lake: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Workspace":
        """Create a workspace with the default layout under `root` or a new shared directory."""
        return cls(spark, resolve_output_root(spark, root))

    def landed(self, dataset: Dataset) -> str:
        """Return the path of the CSV files written by the ingest step."""
        return f"{self.root}/landed/{dataset.name}"

    def landed_list(self, name: str) -> str:
        """Return the path of a code list copied by the ingest step."""
        return f"{self.root}/landed/{name}"

    def quarantine(self, dataset: Dataset) -> str:
        """Return the quarantine path for delivered CSV lines that the transform step will skip."""
        return f"{self.root}/landed/quarantine/{dataset.name}"

    def cleaned(self, dataset: Dataset) -> str:
        """Return the path of the Parquet files written by the transform step."""
        return f"{self.root}/cleaned/{dataset.name}"

    def raw_zone(self, dataset: Dataset) -> str:
        """Return the path of a dataset's CSV copy in the data lake's raw zone."""
        return f"{self.raw_lake or self.root + '/lake'}/raw/{dataset.name}"

    def delivery_archive(self) -> str:
        """Return the data lake path where delivered extracts are archived."""
        return f"{self.raw_lake or self.root + '/lake'}/raw/deliveries"

    def processed_zone(self, dataset: Dataset) -> str:
        """Return the path of a dataset's Parquet copy in the data lake's processed zone."""
        return f"{self.processed_lake or self.root + '/lake'}/processed/{dataset.name}"

    def report(self, name: str) -> str:
        """Return the Parquet path of a report served to the dashboard."""
        return f"{self.root}/reports/{name}"

    def namespace(self, layer: str) -> Namespace:
        """Return a layer's configured namespace (no prefix or suffix added), or the default."""
        name = (self.namespaces.get(layer) or DEFAULT_NAMESPACE).strip()
        # Qualify the path: the catalog resolves relative paths against its own warehouse directory.
        location = storage.qualify_path(self.spark, f"{self.root}/warehouse/{name}")
        return Namespace(self.spark, name, location)

    def raw_table(self, dataset: Dataset) -> MonthlyTable:
        """Return the warehouse table that a dataset's cleaned rows are loaded into."""
        cluster_by = [dimension.source_code for dimension in dataset.cluster_by]
        return MonthlyTable(self.namespace("raw"), dataset.name, cluster_by)
