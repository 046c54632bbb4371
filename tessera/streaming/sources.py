"""Streaming reads of input tables that grow by new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import schemas
from tessera.sources.tables import table_path


def stream_table(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of input table ``name`` as they land.

    The table is ``<folder>/<name>.parquet``, a file or a folder of files.  With ``glob``, it is all
    matching files directly in ``folder`` (e.g. ``*.parquet`` for a folder of drops).  Files are taken oldest first.
    """
    reader = spark.readStream.schema(schemas.INPUTS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        return reader.option("pathGlobFilter", glob).parquet(folder)
    # As a pattern the path may name a single file; Spark streams plain paths only from folders.
    return reader.parquet(table_path(folder, f"{{{name}}}"))
