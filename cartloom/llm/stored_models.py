"""Save and load text models as Parquet, so a model trained once can score multiple corpora.

Each model field is stored as one row: arrays in NumPy's NPY format, everything else as JSON.
Nothing is pickled, so loading a model cannot execute arbitrary code.
"""

from __future__ import annotations

import io
import json
from dataclasses import asdict
from typing import get_args

import numpy as np
from pyspark.sql import Row, SparkSession

from cartloom.llm.language import LanguageModel
from cartloom.llm.quality import QualityModel, QualitySettings
from cartloom.llm.toxicity import ToxicityModel

TextModel = LanguageModel | QualityModel | ToxicityModel

MODEL_TYPES = {cls.__name__: cls for cls in get_args(TextModel)}
MAX_FIELDS = max(len(cls._fields) for cls in MODEL_TYPES.values())
FIELD_SCHEMA = "kind string, field string, npy binary, json string"


def save_model(spark: SparkSession, model: TextModel, path: str) -> None:
    """Save a model to any file system that Spark supports. Fails if ``path`` already exists."""
    class_name = type(model).__name__
    rows = [
        (class_name, field, *_serialize_field(value))
        for field, value in model._asdict().items()
    ]
    spark.createDataFrame(rows, FIELD_SCHEMA).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> TextModel:
    """Load a model written by ``save_model``, with identical scores. Other tables are rejected."""
    rows = spark.read.schema(FIELD_SCHEMA).parquet(path).take(MAX_FIELDS + 1)
    model_cls = MODEL_TYPES.get(rows[0].kind) if rows else None
    if model_cls is None or sorted(row.field for row in rows) != sorted(
        model_cls._fields
    ):
        raise ValueError(f"{path} holds no complete text model")
    fields = {row.field: _deserialize_field(row) for row in rows}
    if model_cls is QualityModel:
        gram_sizes = tuple(fields["settings"].pop("gram_sizes"))
        fields["settings"] = QualitySettings(
            gram_sizes=gram_sizes, **fields["settings"]
        )
    return model_cls(**fields)


def _serialize_field(value: object) -> tuple[bytes | None, str | None]:
    if not isinstance(value, np.ndarray):
        return None, json.dumps(value, default=asdict)
    buffer = io.BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return buffer.getvalue(), None


def _deserialize_field(row: Row) -> object:
    if row.npy is None:
        return json.loads(row.json)
    return np.load(io.BytesIO(row.npy), allow_pickle=False)
