"""Persist fitted parameters and evaluation metrics as small JSON files."""

import json
import logging
from dataclasses import asdict, fields, is_dataclass
from typing import Self

from pyspark.sql import SparkSession

from tillroll.storage.files import child, read_text, write_text

log = logging.getLogger(__name__)

MODEL_FILE = "model.json"
QUALITY_FILE = "quality.json"


class PersistableModel:
    """Mixin that saves a dataclass of fitted parameters and reloads it for later scoring."""

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the parameters to ``model_dir``, overwriting any existing ones."""
        write_text(
            spark, child(model_dir, MODEL_FILE), json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the model saved in ``model_dir``."""
        params = json.loads(read_text(spark, child(model_dir, MODEL_FILE)))
        nested = {
            f.name: f.type(**params[f.name])
            for f in fields(cls)
            if is_dataclass(f.type)
        }
        return cls(**params | nested)


def report_quality(spark: SparkSession, model_dir: str, metrics: dict) -> None:
    """Log a model's metrics on held-out data and write them alongside the model."""
    log.info("Test quality in %s: %s", model_dir, metrics)
    write_text(spark, child(model_dir, QUALITY_FILE), json.dumps(metrics, indent=2))
