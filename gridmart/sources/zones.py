"""Output zones: subfolders of the output folder whose tables are overwritten on every run."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from gridmart.runtime import resolve_output_folder
from gridmart.sources import storage

_MARKER = "_GRIDMART_ZONE"


def claim_zone(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Mark a zone as job-managed and return its path. Raise if the folder is non-empty and has no marker."""
    zone_path = f"{resolve_output_folder(spark, out_dir)}/{name}"
    entries = storage.list_names(spark, zone_path)
    if not entries:
        storage.create_text_atomically(
            spark,
            f"{zone_path}/{_MARKER}",
            "Jobs overwrite the tables in this folder.\n",
        )
    elif not any(entry.startswith(_MARKER) for entry in entries):
        raise FileExistsError(
            f"{zone_path} holds files that no job wrote; choose another output folder"
        )
    return zone_path


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that fully overwrites a zone table, even if the cluster uses dynamic partition overwrite."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")
