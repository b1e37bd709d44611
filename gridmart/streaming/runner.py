"""Process newly arrived files in micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridmart.operators.constraints import TableSpec
from gridmart.operators.reshape import union_by_name
from gridmart.plans.load.loader import get_warehouse
from gridmart.runtime import resolve_output_folder
from gridmart.sources.tables import stream_table
from gridmart.sources.warehouse import Snapshot

FILES_PER_BATCH = 10_000


def process_new_files(
    spark: SparkSession,
    data_dir: str,
    source_specs: Sequence[TableSpec],
    update_fn: Callable[..., None],
    out_dir: str | None,
    files_per_batch: int = FILES_PER_BATCH,
) -> Snapshot:
    """Apply `update_fn` to all files that arrived since the last run, and return the resulting snapshot.

    `update_fn` receives a draft and one micro-batch DataFrame per table in `source_specs`. All sources share
    one streaming query because the warehouse allows only one writer. Checkpoints are stored under
    `<out_dir>/progress`, so each run resumes where the previous one stopped.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    warehouse = get_warehouse(spark, out_dir)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        draft = warehouse.begin()
        update_fn(
            draft,
            *(
                batch_df.where(col("_table") == spec.name).select(*spec.columns)
                for spec in source_specs
            ),
        )
        draft.publish()

    streams = {
        spec.name: stream_table(spark, data_dir, spec, files_per_batch)
        for spec in source_specs
    }
    tagged_df = union_by_name(
        stream.withColumn("_table", lit(name)) for name, stream in streams.items()
    )
    writer = tagged_df.writeStream.foreachBatch(process_batch)
    checkpoint_dir = f"{out_dir}/progress/{'_and_'.join(streams)}"
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()
    return warehouse.current()
