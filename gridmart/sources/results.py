"""Write the result tables of a report or study."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridmart.runtime import run_concurrently
from gridmart.sources.zones import overwrite_writer

Job = Callable[[SparkSession, str], DataFrame]


def write_result_tables(
    spark: SparkSession,
    table_builders: Mapping[str, Callable[[], DataFrame]],
    folder: str,
) -> dict[str, DataFrame]:
    """Build the tables concurrently, write each as Parquet to `<folder>/<name>`, and return the written tables."""

    def build_and_write(name: str) -> DataFrame:
        result = table_builders[name]()
        overwrite_writer(result).parquet(f"{folder}/{name}")
        return spark.read.schema(result.schema).parquet(f"{folder}/{name}")

    return run_concurrently(
        spark, {name: partial(build_and_write, name) for name in table_builders}
    )


def write_job_results(
    spark: SparkSession, data_dir: str, jobs: Iterable[Job], folder: str
) -> dict[Job, DataFrame]:
    """Run the jobs through `write_result_tables`, naming each result table after its job."""
    jobs_by_name = {job.__name__: job for job in jobs}
    results = write_result_tables(
        spark,
        {name: partial(job, spark, data_dir) for name, job in jobs_by_name.items()},
        folder,
    )
    return {job: results[name] for name, job in jobs_by_name.items()}
