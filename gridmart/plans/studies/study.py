"""Run the full hypothesis study as a single job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit

from gridmart.model import HOME_ECONOMY
from gridmart.operators.reshape import union_by_name
from gridmart.plans.quality.loaded import describe_measures
from gridmart.plans.studies.energy_mix import mix_shift_test
from gridmart.plans.studies.inflation import (
    measure_correlation_matrix,
    price_cpi_comovement,
    price_cpi_regression,
)
from gridmart.plans.studies.production import (
    price_production_all,
    price_production_best_lag,
    price_production_high_income,
)
from gridmart.plans.studies.shocks import anomaly_window_test
from gridmart.sources.results import write_job_results
from gridmart.sources.zones import claim_zone

# Maps each analysis that produces a verdict to the hypothesis it tests.
ANALYSES = {
    price_production_high_income: "H1",
    price_production_all: "H1",
    price_production_best_lag: "H1",
    price_cpi_comovement: "H2",
    mix_shift_test: "H3",
    anomaly_window_test: "H4",
}
BACKGROUND_ANALYSES = (
    describe_measures,
    price_cpi_regression,
    measure_correlation_matrix,
)


def hypothesis_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test all four hypotheses and count economies by verdict.

    Each analysis, including the summary statistics, price regression and correlation matrix, is
    written as a table under `<out_dir>/study`.
    """
    results = write_job_results(
        spark,
        data_dir,
        [*ANALYSES, *BACKGROUND_ANALYSES],
        claim_zone(spark, out_dir, "study"),
    )
    verdicts = union_by_name(
        results[job].select(
            lit(hypothesis).alias("hypothesis"),
            lit(job.__name__).alias("analysis"),
            "verdict",
            "country_code",
        )
        for job, hypothesis in ANALYSES.items()
    )
    return verdicts.groupBy("hypothesis", "analysis", "verdict").agg(
        count("*").alias("economy_count"),
        bool_or(col("country_code") == HOME_ECONOMY).alias("has_home"),
    )
