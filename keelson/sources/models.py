"""Saving and loading fitted pipelines."""

from __future__ import annotations

from pyspark.ml import PipelineModel


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline to the new folder ``path``; an existing one is refused."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a pipeline saved by :func:`save_model`, for example in a scoring job."""
    return PipelineModel.load(path)
