"""Pass staged records to downstream tasks as CSV."""

from pyspark.sql import DataFrame, SparkSession

from gridmart.schema import RETAIL_RECORDS
from gridmart.sources.csv_zone import read_csv, write_csv
from gridmart.sources.tables import read_table
from gridmart.sources.zones import claim_zone


def staging_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the staged retail records to CSV with a header and read them back as a downstream task would.

    All values are preserved, except that empty strings become null, as in most CSV readers.
    """
    csv_dir = f"{claim_zone(spark, out_dir, 'staging')}/{RETAIL_RECORDS.name}"
    write_csv(read_table(spark, data_dir, RETAIL_RECORDS), csv_dir)
    return read_csv(spark, csv_dir, RETAIL_RECORDS.ddl, empty_as_null=True)
