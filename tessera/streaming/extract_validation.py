"""Continuous validation of extract lines as new extract files arrive.

Each line is judged on its own by the rules of the batch validation, so the
stream needs no state.  Invalid lines are appended to a quarantine table by
the Parquet file sink, whose commit log together with the query checkpoint
makes every micro-batch land exactly once: a stop and restart neither loses
nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.sales.extract import validate_extract


def start_extract_validation(lines: DataFrame, quarantine_path: str, checkpoint_path: str,
                             available_now: bool = False) -> StreamingQuery:
    """Start validating a stream of ``order_extract`` rows into ``quarantine_path``."""
    writer = (
        validate_extract(lines).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(quarantine_path)
