"""Job registry, grouped by subject. Each job takes a SparkSession and an input directory and returns a DataFrame."""

from gridmart.plans.ingest.indicator_files import (
    indicator_file_manifest,
    rejected_indicator_lines,
    stage_indicator_files,
)
from gridmart.plans.ingest.landing import (
    land_indicator_files,
    land_lists,
    land_service_export,
    land_service_pages,
    land_workbooks,
)
from gridmart.plans.ingest.pages import (
    audit_paged_requests,
    extract_generation_pages,
    extract_retail_pages,
    fetch_service_pages,
    replay_service_pages,
)
from gridmart.plans.ingest.records import stage_landed_sources
from gridmart.plans.ingest.staging import staging_csv_round_trip
from gridmart.plans.ingest.workbooks import (
    convert_workbooks_to_csv,
    extract_country_row_workbooks,
    extract_period_row_workbooks,
)
from gridmart.plans.load.admission import check_load_constraints
from gridmart.plans.load.daily import daily_warehouse_run
from gridmart.plans.load.database import database_round_trip, publish_warehouse
from gridmart.plans.load.dimensions import (
    upsert_country_dimension,
    upsert_sector_dimension,
)
from gridmart.plans.load.facts import (
    load_warehouse,
    replace_generation_periods,
    resume_interrupted_load,
)
from gridmart.plans.load.preview import preview_load_changes
from gridmart.plans.load.views import refresh_generation_view, refresh_retail_view
from gridmart.plans.load.workbooks import load_macro_from_workbooks
from gridmart.plans.marts.cubes import (
    cube_slice_drilldown,
    generation_cube,
    macro_cube,
    retail_cube,
)
from gridmart.plans.marts.pivots import (
    cpi_by_country,
    cpi_by_region,
    gdp_by_country,
    peak_price_quarters,
    production_pivot,
    quarterly_production_matrix,
)
from gridmart.plans.quality.loaded import (
    describe_measures,
    describe_warehouse_columns,
    fact_coverage,
    member_counts,
)
from gridmart.plans.quality.report import data_quality_report
from gridmart.plans.quality.roles import summarize_by_column_role
from gridmart.plans.quality.staged import (
    approx_distinct_members,
    approx_generation_fences,
    fuel_imbalance,
    indicator_mean_imbalance,
    indicator_panel_coverage,
    iqr_outliers,
    iqr_outliers_by_country,
    missing_by_column,
    missing_by_country,
    staged_column_types,
    staged_extents,
    staged_sparsity,
    staging_preview,
)
from gridmart.plans.reports.adhoc import adhoc_warehouse_sql, exchange_rate_availability
from gridmart.plans.reports.prices import (
    monthly_fx_vs_price,
    monthly_price_vs_cpi,
    quarterly_fx_vs_price,
    quarterly_price_by_sector,
    quarterly_production_vs_sales,
    yoy_price_change,
)
from gridmart.plans.reports.revenue import (
    revenue_share_by_sector,
    revenue_share_from_records,
    revenue_structure_shift,
)
from gridmart.plans.studies.energy_mix import (
    mix_shift_test,
    monthly_energy_mix,
    quarterly_energy_mix,
    yearly_energy_mix,
    yearly_mean_shares,
)
from gridmart.plans.studies.inflation import (
    controlled_price_regression,
    fx_price_verdict,
    measure_correlation_matrix,
    peak_alignment,
    price_cpi_comovement,
    price_cpi_diagnostics,
    price_cpi_regression,
    rolling_price_cpi_correlation,
)
from gridmart.plans.studies.production import (
    monthly_percent_changes,
    price_production_all,
    price_production_best_lag,
    price_production_high_income,
    production_trend_lines,
    quarterly_correlation_verdict,
    quarterly_price_trend,
)
from gridmart.plans.studies.shocks import (
    anomaly_periods,
    anomaly_window_test,
    impute_indicator_means,
    simultaneous_anomalies,
    usable_indicators,
    zscore_heatmap,
)
from gridmart.plans.studies.study import hypothesis_study
from gridmart.plans.transform.analysts import landed_files_to_clean_zone
from gridmart.plans.transform.dimensions import (
    build_country_dimension,
    build_fuel_dimension,
    build_time_dimension,
)
from gridmart.plans.transform.electricity import (
    clean_generation_all_producers,
    clean_generation_records,
    clean_retail_records,
    retail_revenue_crosscheck,
)
from gridmart.plans.transform.facts import (
    align_indicators_on_cpi,
    build_fact_generation,
    build_fact_macro,
    build_fact_retail,
)
from gridmart.plans.transform.indicators import (
    clean_indicator_records,
    combine_indicators,
    expand_gdp_to_month_grid,
    expand_year_records,
    fill_indicator_gaps,
)
from gridmart.plans.transform.zones import (
    build_clean_zone,
    set_aside_records,
    transform_star_schema,
)
from gridmart.streaming.facts import (
    stream_generation_facts,
    stream_macro_facts,
    stream_retail_facts,
    stream_retail_view,
)
from gridmart.streaming.pages import stream_page_ingest

JOBS_BY_SUBJECT = {
    "ingest": (
        stage_indicator_files,
        rejected_indicator_lines,
        indicator_file_manifest,
        land_lists,
        land_indicator_files,
        land_workbooks,
        land_service_pages,
        land_service_export,
        fetch_service_pages,
        replay_service_pages,
        audit_paged_requests,
        extract_retail_pages,
        extract_generation_pages,
        staging_csv_round_trip,
        extract_period_row_workbooks,
        extract_country_row_workbooks,
        convert_workbooks_to_csv,
        stage_landed_sources,
    ),
    "transform": (
        build_time_dimension,
        build_fuel_dimension,
        build_country_dimension,
        clean_retail_records,
        retail_revenue_crosscheck,
        clean_generation_records,
        clean_generation_all_producers,
        build_fact_retail,
        build_fact_generation,
        build_fact_macro,
        align_indicators_on_cpi,
        clean_indicator_records,
        combine_indicators,
        expand_gdp_to_month_grid,
        expand_year_records,
        fill_indicator_gaps,
        set_aside_records,
        transform_star_schema,
        build_clean_zone,
        landed_files_to_clean_zone,
    ),
    "load": (
        check_load_constraints,
        daily_warehouse_run,
        database_round_trip,
        publish_warehouse,
        upsert_sector_dimension,
        upsert_country_dimension,
        load_warehouse,
        preview_load_changes,
        load_macro_from_workbooks,
        replace_generation_periods,
        resume_interrupted_load,
        refresh_generation_view,
        refresh_retail_view,
    ),
    "quality": (
        describe_warehouse_columns,
        describe_measures,
        fact_coverage,
        member_counts,
        data_quality_report,
        summarize_by_column_role,
        staging_preview,
        staged_sparsity,
        staged_column_types,
        staged_extents,
        missing_by_column,
        missing_by_country,
        fuel_imbalance,
        indicator_mean_imbalance,
        iqr_outliers,
        iqr_outliers_by_country,
        approx_generation_fences,
        approx_distinct_members,
        indicator_panel_coverage,
    ),
    "marts": (
        macro_cube,
        retail_cube,
        generation_cube,
        cube_slice_drilldown,
        production_pivot,
        cpi_by_country,
        cpi_by_region,
        gdp_by_country,
        quarterly_production_matrix,
        peak_price_quarters,
    ),
    "reports": (
        adhoc_warehouse_sql,
        exchange_rate_availability,
        monthly_price_vs_cpi,
        quarterly_price_by_sector,
        yoy_price_change,
        quarterly_production_vs_sales,
        monthly_fx_vs_price,
        quarterly_fx_vs_price,
        revenue_share_by_sector,
        revenue_share_from_records,
        revenue_structure_shift,
    ),
    "studies": (
        quarterly_energy_mix,
        yearly_energy_mix,
        yearly_mean_shares,
        monthly_energy_mix,
        mix_shift_test,
        price_cpi_comovement,
        rolling_price_cpi_correlation,
        peak_alignment,
        price_cpi_regression,
        price_cpi_diagnostics,
        controlled_price_regression,
        measure_correlation_matrix,
        fx_price_verdict,
        price_production_high_income,
        price_production_all,
        price_production_best_lag,
        production_trend_lines,
        quarterly_correlation_verdict,
        quarterly_price_trend,
        monthly_percent_changes,
        usable_indicators,
        impute_indicator_means,
        simultaneous_anomalies,
        zscore_heatmap,
        anomaly_window_test,
        anomaly_periods,
        hypothesis_study,
    ),
    "streaming": (
        stream_generation_facts,
        stream_retail_view,
        stream_macro_facts,
        stream_retail_facts,
        stream_page_ingest,
    ),
}
JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
