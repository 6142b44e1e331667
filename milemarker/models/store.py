"""Save and load fitted models for scoring in later runs."""

import json

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from milemarker.errors import ModelInputError
from milemarker.models.encoding import ScalerParams
from milemarker.models.levels import Levels, CategorySize
from milemarker.models.logistic import LogisticModel
from milemarker.sources.storage import join_path, read_text, write_text

_PARAMETERS = "parameters.json"
_LEVELS = "levels.parquet"


def save_model(model: LogisticModel, model_dir: str) -> None:
    """Save the model with its medians, levels and scaling, overwriting any in ``model_dir``.

    The parameters file is truncated first and written last, so a partial save cannot be loaded.
    """
    spark = model.levels.table.sparkSession
    write_text(spark, join_path(model_dir, _PARAMETERS), "")
    model.levels.table.write.parquet(join_path(model_dir, _LEVELS), mode="overwrite")
    parameters = {**vars(model), "levels": model.levels.sizes}
    write_text(spark, join_path(model_dir, _PARAMETERS), json.dumps(parameters))


def load_model(spark: SparkSession, model_dir: str) -> LogisticModel:
    """Load a saved model, raising ``ModelInputError`` if it is missing or incomplete."""
    try:
        parameters = json.loads(read_text(spark, join_path(model_dir, _PARAMETERS)))
        scales = {
            name: ScalerParams(*scale)
            for name, scale in parameters.pop("scales").items()
        }
        sizes = {
            name: CategorySize(*size) for name, size in parameters.pop("levels").items()
        }
        levels = Levels(spark.read.parquet(join_path(model_dir, _LEVELS)), sizes)
    except (
        FileNotFoundError,
        json.JSONDecodeError,
        KeyError,
        AnalysisException,
    ) as error:
        raise ModelInputError(f"there is no complete model in {model_dir}") from error
    if levels.table.count() != levels.size.levels:
        raise ModelInputError(
            f"there is no complete model in {model_dir}: levels are missing"
        )
    return LogisticModel(scales, levels, **parameters)
