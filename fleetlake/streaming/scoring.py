"""Continuous scoring of condition readings with the failure classifier."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, functions as F

from fleetlake.operators import ml

SCORE_COLUMNS = ["reading_id", "truck_id", "prediction", "failure_probability", "failure_risk"]


def start_scoring(readings: DataFrame, model: PipelineModel, sink_path: str, checkpoint: str,
                  available_now: bool = True):
    """Append risk scores of readings with unknown outcome to a Parquet table.

    The file sink and checkpoint together score each reading exactly once,
    also across restarts.
    """
    pending = readings.filter(F.col("will_fail").isNull())
    scores = ml.score_readings(model, pending).select(*SCORE_COLUMNS)
    writer = (scores.writeStream.outputMode("append").format("parquet")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
