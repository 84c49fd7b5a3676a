"""Persist trained models as small JSON files on shared storage, so one job can train and many others can score."""

from dataclasses import fields
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from shelfstats import files
from shelfstats.llm.gru import ByteGru
from shelfstats.llm.language import LanguageModel
from shelfstats.llm.quality_classifier import QualityModel
from shelfstats.llm.resampling import Importance
from shelfstats.llm.toxicity import SpanTagger
from shelfstats.llm.whitening import Whitening

Model = LanguageModel | QualityModel | SpanTagger | Importance | Whitening


def _to_serializable(value: Any) -> Any:
    if isinstance(value, tuple):
        return [_to_serializable(item) for item in value]
    return value.tolist() if isinstance(value, np.ndarray | pa.Array) else value


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a new JSON file at ``path``."""
    values = {
        field.name: _to_serializable(getattr(model, field.name))
        for field in fields(model)
    }
    files.write_json_atomic(spark, path, {type(model).__name__: values})


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the model saved at ``path``. It produces exactly the same scores as the original."""
    match files.read_json(spark, path):
        case {"LanguageModel": {"languages": languages, "network": network}}:
            return LanguageModel(
                tuple(languages),
                ByteGru(*(np.array(weights, np.float32) for weights in network)),
            )
        case {"QualityModel": {"prior": prior, **arrays}}:
            return QualityModel(
                prior=prior,
                **{name: np.array(values) for name, values in arrays.items()},
            )
        case {"SpanTagger": {"features": features, **arrays}}:
            feature_array = pa.array(features, pa.large_string())
            return SpanTagger(
                feature_array,
                **{name: np.array(values) for name, values in arrays.items()},
            )
        case {"Importance": {"max_words": max_words, "gains": gains}}:
            return Importance(max_words, np.array(gains))
        case {"Whitening": {"count": count, "total_variance": total, **arrays}}:
            return Whitening(
                count,
                total_variance=total,
                **{name: np.array(values) for name, values in arrays.items()},
            )
    raise ValueError(f"{path} holds no model")
