"""Streaming inference: score incoming feature rows with saved forecast models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattloom.jobs.forecasting import load_models
from wattloom.models.forests import predict
from wattloom.schemas import FEATURES, STUDY, TARGET, TIME, to_ddl
from wattloom.sources import storage
from wattloom.streaming import runner

INPUT_SCHEMA = to_ddl(
    {
        STUDY: "bigint",
        TIME: "timestamp_ntz",
        **dict.fromkeys((TARGET, *FEATURES), "double"),
    }
)
FORECAST_SCHEMA = (
    f"{STUDY} bigint, {TIME} timestamp_ntz, {TARGET} double, prediction double"
)


def read_streamed_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the forecasts written by `start_scoring`."""
    return spark.read.schema(FORECAST_SCHEMA).parquet(f"{folder}/rows").drop("batch")


def start_scoring(
    spark: SparkSession,
    inbox: str,
    model_folder: str,
    folder: str,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Append a forecast for each incoming row whose study has a saved model. This job does not train models.

    Each micro-batch loads the latest models from `model_folder`, so retraining needs no restart. Rows without
    a model go to `<folder>/unscored`. Both outputs are partitioned by batch ID, and a retry overwrites its partition.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        models_df = load_models(spark, model_folder)
        storage.write_table(
            batch_df.join(models_df, STUDY, "left_anti"),
            f"{folder}/unscored/batch={batch_id}",
        )
        forecasts_df = predict(batch_df, models_df).select(
            STUDY, TIME, TARGET, "prediction"
        )
        storage.write_table(forecasts_df, f"{folder}/rows/batch={batch_id}")

    return [
        runner.start_foreach_batch(
            spark.readStream.schema(INPUT_SCHEMA).parquet(inbox),
            score_batch,
            folder,
            trigger_interval,
        )
    ]
