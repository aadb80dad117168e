"""Pipeline from raw CSV files to a ranking of likely buyers, in five restartable stages."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cartlight.defaults import AS_OF, CUTOFF, REFERENCE_DATE
from cartlight.features.store import FeatureStore
from cartlight.plans.explore import run_exploration
from cartlight.plans.features import build_features, read_summary_values
from cartlight.plans.ingest import EventLoader, files_left_out
from cartlight.plans.predict import score_users, train_as_of
from cartlight.plans.runs import Run
from cartlight.prediction.model import DEFAULT_FOREST_SETTINGS, ForestSettings
from cartlight.prediction.snapshots import extract_stored_features
from cartlight.sources.csv_files import CsvFormat
from cartlight.sources.tables import Table, read_table

STAGES = ("load", "explore", "features", "train", "score")


class PipelineFailures(NamedTuple):
    """The status of each file that was not loaded, and the error of each analysis that failed."""

    files: Mapping[str, str]
    analyses: Mapping[str, str]


@dataclass(frozen=True)
class EndToEndPipeline:
    """Pipeline whose stages read upstream outputs from `folder`, so each can run independently."""

    spark: SparkSession
    paths: Sequence[str]
    folder: str
    cutoff: datetime = CUTOFF
    reference_date: datetime = REFERENCE_DATE
    as_of: datetime = AS_OF
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS
    layout: CsvFormat = CsvFormat()
    summarise: bool = False

    def run(self, stages: Collection[str] = STAGES) -> PipelineFailures:
        """Run the selected stages in order. File and analysis failures are returned, not raised.

        After an interruption or a failed analysis, repeating the call skips the completed stages,
        unless more events have been loaded since.
        """
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}")
        stage_fns = (
            self._load,
            self._explore,
            self._features,
            self._train,
            self._score,
        )
        parameters = {
            name: value for name, value in vars(self).items() if name != "spark"
        }
        events = Table(self.spark, f"{self.folder}/events")
        failures = defaultdict(dict)
        with Run(self.spark, **parameters) as run:
            for name, stage_fn in zip(STAGES, stage_fns, strict=True):
                if name in stages:
                    events_revision = None if name == "load" else events.revision()
                    failures[name] = run.stage(name, stage_fn, events_revision)
            if failures["explore"]:
                run.keep_open()
        return PipelineFailures(failures["load"], failures["explore"])

    def ranking(self) -> DataFrame:
        """Return every user's features, segment, purchase probability and rank."""
        return read_table(self.spark, f"{self.folder}/ranking/scores")

    def summary_values(self) -> DataFrame:
        """Return the feature summary values written by a run with `summarise` enabled."""
        return read_summary_values(self.spark, f"{self.folder}/feature_reports")

    def _load(self) -> dict[str, str]:
        return files_left_out(
            EventLoader(self.spark, self.folder, self.layout).load(self.paths)
        )

    def _explore(self) -> dict[str, str]:
        outcome = run_exploration(
            self.spark, f"{self.folder}/events", f"{self.folder}/exploration"
        )
        return {name: repr(error) for name, error in outcome.failures.items()}

    def _features(self) -> None:
        build_features(
            self.spark,
            source=f"{self.folder}/events",
            store=f"{self.folder}/store",
            output=f"{self.folder}/feature_reports",
            cutoff=self.cutoff,
            reference_date=self.reference_date,
            summarise=self.summarise,
        )

    def _train(self) -> None:
        model, _ = train_as_of(
            read_table(self.spark, f"{self.folder}/events"),
            output=f"{self.folder}/evaluation",
            as_of=self.as_of,
            cutoff=self.cutoff,
            settings=self.forest,
        )
        model.save(self.spark, f"{self.folder}/model")

    def _score(self) -> None:
        users = FeatureStore(self.spark, f"{self.folder}/store").users.read()
        features = extract_stored_features(users, "rfm_score.segment")
        score_users(features, f"{self.folder}/model", f"{self.folder}/ranking")
