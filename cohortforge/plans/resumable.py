"""A k-means run that checkpoints its progress and can resume after an interruption."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortforge.config import RunOptions
from cohortforge.models import selection
from cohortforge.models.embedding import embed
from cohortforge.operators.centres import CentresFit
from cohortforge.operators.feature_table import FeatureTable
from cohortforge.operators.features import build_features
from cohortforge.operators.points import Points
from cohortforge.operators.retail import Retail
from cohortforge.plans.inputs import read_retail, retail_paths
from cohortforge.plans.run import ModelInput, Run, fit_repeats, publish
from cohortforge.session import run_concurrently, create_local_df
from cohortforge.sources import files
from cohortforge.sources.results import ResultFolder

# Number of K values fitted in shared passes between checkpoints. An interruption loses at most this many fits.
FITS_PER_STEP = 3


def _unpack_fits_and_scores(
    completed_fits: dict[int, dict],
) -> tuple[dict[int, CentresFit], selection.Scores]:
    fits = {
        k: CentresFit(*map(np.array, fit["model"].values()))
        for k, fit in completed_fits.items()
    }
    return fits, {k: fit["scores"] for k, fit in completed_fits.items()}


@dataclass(frozen=True)
class Attempt:
    """A single attempt at a resumable run.

    Checkpoints are keyed by a fingerprint of the options and the input files' paths, sizes and modification times,
    so they are never reused for other inputs or options. A checkpoint is committed once its metadata is fully written.
    """

    retail: Retail
    results: ResultFolder
    options: RunOptions
    fingerprint: str
    number: int

    @classmethod
    def begin(
        cls,
        retail: Retail,
        paths: Iterable[str],
        results: ResultFolder,
        options: RunOptions = RunOptions(),
    ) -> Attempt:
        """Register a new attempt for the ``retail`` inputs, which were read from ``paths``."""
        if options.clustering.algorithm not in ("kmeans", "minibatch"):
            raise ValueError("only a k-means search can be resumed")
        file_metadata = [
            files.list_file_metadata(results.spark, path) for path in paths
        ]
        fingerprint = hashlib.sha256(
            repr((options, file_metadata)).encode()
        ).hexdigest()[:24]
        attempt_number = 1 + len(
            files.glob_paths(
                results.spark, results.path(f"work/{fingerprint}/meta/attempt_*.json")
            )
        )
        attempt = cls(retail, results, options, fingerprint, attempt_number)
        attempt.work.write_document(
            f"attempt_{attempt_number}", {"options": asdict(options)}
        )
        return attempt

    @property
    def work(self) -> ResultFolder:
        return ResultFolder(
            self.results.spark, self.results.path(f"work/{self.fingerprint}")
        )

    @cached_property
    def inputs(self) -> ModelInput:
        checkpoints = self.work
        if checkpoints.read_document("model_input") is None:
            build = build_features(self.retail, self.options.features)
            model_input, _ = run_concurrently(
                checkpoints.spark,
                lambda: ModelInput.of(build, self.options),
                lambda: self.results.log_issues(build.issues()),
            )
            checkpoints.write_tables(
                {
                    "features": model_input.features.frame,
                    "filtered_out": model_input.filtered_out,
                }
            )
            checkpoints.write_document("model_input", model_input.description)
        metadata = checkpoints.read_document("model_input")
        names = tuple(metadata["features"])
        row_count = metadata["kept_customers"]
        features = FeatureTable(checkpoints.read_table("features"), names, row_count)
        return ModelInput(features, checkpoints.read_table("filtered_out"), metadata)

    @cached_property
    def space(self) -> tuple[Points, dict]:
        """The points to cluster and their embedding metadata."""
        checkpoints = self.work
        scaled = self.inputs.scaled
        if self.options.embedding.method == "none":
            return embed(scaled, self.options.embedding)
        if checkpoints.read_document("space") is None:
            points, embedding = embed(scaled, self.options.embedding)
            checkpoints.write_table("space", points.frame)
            checkpoints.write_document(
                "space", {"width": points.width, "embedding": embedding}
            )
        metadata = checkpoints.read_document("space")
        return (
            Points.of(checkpoints.read_table("space"), metadata["width"], scaled.count),
            metadata["embedding"],
        )

    def finished_fits(self) -> dict[int, dict]:
        """Return the checkpointed fits keyed by K, each with its ``attempt`` number, ``model`` and ``scores``."""
        fits = {
            k: self.work.read_document(f"fit_{k}") for k in self.options.clustering.ks
        }
        return {k: fit for k, fit in fits.items() if fit is not None}

    def step(self) -> bool:
        """Fit and checkpoint the next batch of K values. Return False if none were pending."""
        clustering = self.options.clustering
        completed_fits = self.finished_fits()
        ks = [k for k in clustering.ks if k not in completed_fits][:FITS_PER_STEP]
        if ks:
            fits = selection.fit_centres(self.space[0], ks, clustering)
            for k, scores in selection.score_centres(
                self.space[0], fits, clustering
            ).items():
                fit = {
                    "attempt": self.number,
                    "model": asdict(fits[k]),
                    "scores": scores,
                }
                self.work.write_document(f"fit_{k}", fit)
        return bool(ks)

    def finish(self) -> dict[int, dict]:
        """Fit the remaining K values, publish unless the latest run has the same fingerprint, and return all fits."""
        while self.step():
            pass
        completed_fits = self.finished_fits()
        latest_run = self.results.latest_run()
        if (
            not latest_run
            or latest_run.read_document("run").get("fingerprint") != self.fingerprint
        ):
            points, embedding = self.space
            selected_model = selection.choose_centres(
                points,
                *_unpack_fits_and_scores(completed_fits),
                self.options.clustering,
            )
            run = Run(
                self.options,
                self.inputs,
                points,
                embedding,
                selected_model,
                fit_repeats(points, self.options),
            )
            publish(self.results, run, fingerprint=self.fingerprint)
        return completed_fits


def segment_run_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a restart: stop the default run after one batch of fits, then finish and publish in a second attempt.

    Returns each K's centres and scores, and the attempt that fitted it.
    """
    results = ResultFolder.at(spark, out_dir, "segment_run_resume")
    Attempt.begin(read_retail(spark, data_dir), retail_paths(data_dir), results).step()
    fits = Attempt.begin(
        read_retail(spark, data_dir), retail_paths(data_dir), results
    ).finish()
    models, scores = _unpack_fits_and_scores(fits)
    best_k = selection.best_k_without_empty_clusters(models, scores)
    rows = (
        (
            k,
            fit["attempt"],
            fit["model"]["centres"],
            scores[k]["sse"],
            scores[k]["silhouette"],
            k == best_k,
        )
        for k, fit in fits.items()
    )
    schema = "k int, attempt int, centres array<array<double>>, sse double, silhouette double, chosen boolean"
    return create_local_df(spark, rows, schema)
