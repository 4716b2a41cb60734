"""Save and load fitted models as run outputs."""

from pyspark.sql import DataFrame, SparkSession

from topicsieve.sources import schemas
from topicsieve.sources.catalog import collection_ids
from topicsieve.sources.folders import list_committed_entries, read_entries
from topicsieve.sources.outputs import RunOutputs, Run

MODELS_FOLDER = "models"


def save_models(models: DataFrame, catalog: DataFrame, run: Run) -> None:
    """Save one model per collection, with its feature settings and IDF weights. Models from earlier runs are kept."""
    columns = [column for column in models.columns if column != "collection_id"]
    RunOutputs(run, MODELS_FOLDER, catalog).write(
        models, collection_ids(models), "parquet", columns
    )


def load_models(spark: SparkSession, output_folder: str) -> DataFrame:
    """Load the models saved by all runs under an output folder."""
    folder = f"{output_folder}/{MODELS_FOLDER}"
    models = read_entries(
        spark.read.format("parquet").schema(schemas.MODELS),
        folder,
        list_committed_entries(spark, folder),
    )
    return models.selectExpr(
        "split_part(entry_name, '_', 2) AS collection_id",
        "* EXCEPT (collection_id, entry_name)",
    )
