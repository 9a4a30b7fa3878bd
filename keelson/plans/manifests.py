"""Loading the manifest tables and the tuned model they produce.

:class:`Manifests` reads the labelled and unlabelled manifests of one data
folder, as Parquet or CSV, and derives the merged, clean and discretized tables
from them lazily.  :func:`tuned_model` hands jobs the newest model saved for the
folder, also by another application, and trains one only if there is none.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from keelson.plans import stages
from keelson.plans.spec import PASSENGERS, GridPoint, PipelineSpec
from keelson.sources.csv_files import read_named_csv
from keelson.sources.csv_lines import MANIFEST_TYPES
from keelson.sources.models import load_model
from keelson.sources.tables import read_table, table_path
from keelson.workspace import latest_version, new_version, path_exists, path_key, publish, shared_dir

LABELLED = "manifest_labelled"
UNLABELLED = "manifest_unlabelled"
CSV_LINES = "manifest_csv"
BOARDING = "boarding_feed"
GRID = "tree_grid"


@dataclass
class Manifests:
    spark: SparkSession
    data_dir: str
    spec: PipelineSpec = PASSENGERS

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _has(self, name: str) -> bool:
        return path_exists(self.spark, table_path(self.data_dir, name))

    def _manifest(self, name: str) -> DataFrame:
        """The Parquet table ``name``, or else the CSV file or folder ``<name>.csv`` with a header."""
        as_csv = f"{self.data_dir.rstrip('/')}/{name}.csv"
        if not self._has(name) and path_exists(self.spark, as_csv):
            return read_named_csv(self.spark, as_csv, MANIFEST_TYPES)
        return self.table(name)

    @property
    def labelled(self) -> DataFrame:
        return self._manifest(LABELLED)

    @property
    def unlabelled(self) -> DataFrame:
        return self._manifest(UNLABELLED)

    @property
    def merged(self) -> DataFrame:
        return stages.merge(self.labelled, self.unlabelled, self.spec)

    @property
    def clean(self) -> DataFrame:
        return stages.clean(self.merged, self.spec)

    @cached_property
    def indexer(self) -> PipelineModel:
        return stages.fit_vocabularies(self.clean, self.spec)

    @property
    def discrete(self) -> DataFrame:
        return stages.discretize(self.clean, self.spec, self.indexer)[0]

    def grid(self):
        """The tuning grid from the ``tree_grid`` table, in ``grid_id`` order; without one, the preset's.

        The grid is a fixed table of a few dozen settings, so it is read on the driver.
        """
        if not self._has(GRID):
            return self.spec.grid
        rows = self.table(GRID).orderBy("grid_id").collect()
        return tuple(GridPoint(int(r["grid_id"]), r["impurity"], int(r["max_bins"]), int(r["max_depth"]))
                     for r in rows)

    def spec_with_grid(self) -> PipelineSpec:
        return replace(self.spec, grid=self.grid())


@dataclass(frozen=True)
class TunedModel:
    folder: str

    @property
    def model_path(self) -> str:
        return f"{self.folder}/model"

    @property
    def report_path(self) -> str:
        return f"{self.folder}/report"

    @property
    def grid_path(self) -> str:
        return f"{self.folder}/grid"

    @property
    def folds_path(self) -> str:
        return f"{self.folder}/folds"

    def load(self) -> PipelineModel:
        return load_model(self.model_path)

    def report(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.report_path)


def _models(m: Manifests) -> str:
    return shared_dir(m.spark, "tuned", path_key(m.spark, m.data_dir))


def train_and_save(m: Manifests) -> TunedModel:
    """Tune, refit and save the pipeline, its report and grid results as the newest version."""
    target = TunedModel(new_version(m.spark, _models(m)))
    stages.train(m.clean, m.indexer, m.spec_with_grid(), target.folder)
    publish(m.spark, target.folder)
    return target


def tuned_model(m: Manifests) -> TunedModel:
    """The newest tuned model for ``m``'s data folder, trained now if no application has saved one."""
    folder = latest_version(m.spark, _models(m))
    return TunedModel(folder) if folder else train_and_save(m)
