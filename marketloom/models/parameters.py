"""Shared model utilities: the default training cutoff and JSON parameter persistence."""

import json
from datetime import date

from pyspark.sql import SparkSession

from marketloom.sources import files

# Models are trained on data before this date and evaluated on data from this date onwards.
TRAINING_CUTOFF = date(2024, 1, 1)

_PARAMETERS_FILE = "parameters.json"


def save_parameters(
    spark: SparkSession, model_dir: str, parameters: dict | None
) -> None:
    """Overwrite the saved parameters. Pass None to mark the model as incomplete."""
    files.write_marker(
        spark, files.join(model_dir, _PARAMETERS_FILE), json.dumps(parameters)
    )


def load_parameters(spark: SparkSession, model_dir: str) -> dict:
    """Load the saved parameters. Raise ``FileNotFoundError`` if there is no complete model."""
    parameters = json.loads(
        files.read_marker(spark, files.join(model_dir, _PARAMETERS_FILE)) or "null"
    )
    if parameters is None:
        raise FileNotFoundError(f"No complete model at {model_dir}")
    return parameters
