"""Streaming inference on incoming sessions, before their hits are available."""

from pyspark.sql import DataFrame

from clickmill.feeds import SESSION_KEY, ROW_NO
from clickmill.models.conversion import ConversionModel
from clickmill.streaming.sinks import LiveTable, append_rows


def conversion_scores(
    sessions: DataFrame, training_visits: DataFrame, output_dir: str
) -> LiveTable:
    """Append the predicted conversion probability for each incoming row.

    The model is fitted and saved on the first run only, so that scores stay comparable across restarts.
    """
    spark = sessions.sparkSession
    model_path = f"{output_dir}/model"
    if not ConversionModel.is_saved(spark, model_path):
        ConversionModel.fit(training_visits).save(spark, model_path)
    scored_df = ConversionModel.load(spark, model_path).score(sessions)
    return append_rows(scored_df.select(ROW_NO, SESSION_KEY, "score"), output_dir)
