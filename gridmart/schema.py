"""Schemas, keys and constraints for every table that the jobs read or load."""

from gridmart.functions.periods import DASHED_LABEL
from gridmart.model import CODE_LENGTH, MEASURES
from gridmart.operators.constraints import TableSpec


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


def _staged_table_spec(name: str, *source_columns: str) -> TableSpec:
    return TableSpec(
        name,
        {
            "record_id": "bigint",
            **_columns_of_type("string", *source_columns),
            "extracted_at": "timestamp_ntz",
        },
    )


def source_columns(staged_spec: TableSpec) -> list[str]:
    """Return the raw string columns of a staging table, excluding `record_id` and `extracted_at`."""
    return list(staged_spec.columns)[1:-1]


# Landing tables: one row per API response, CSV file or workbook.

API_PAGES = TableSpec(
    "api_pages",
    {
        **_columns_of_type("bigint", "page_id", "request_id"),
        "route": "string",
        **_columns_of_type("int", "page_offset", "page_length", "http_status"),
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
)
INDICATOR_FILES = TableSpec(
    "indicator_files",
    {
        "file_id": "bigint",
        **_columns_of_type("string", "indicator", "file_name", "content"),
    },
)
WORKBOOK_FILES = TableSpec(
    "workbook_files",
    {
        "file_id": "bigint",
        **_columns_of_type("string", "indicator", "layout", "file_name"),
        "content": "binary",
    },
)

# Recorded API traffic for replay: the requests, and the response to each attempt of each call.

REQUEST_FIELDS = _columns_of_type(
    "string", "route", "areas", "members", "first_period", "last_period"
)
SERVICE_REQUESTS = TableSpec(
    "service_requests", {"request_id": "bigint", **REQUEST_FIELDS}
)
SERVICE_REPLIES = TableSpec(
    "service_replies",
    {
        "reply_id": "bigint",
        **REQUEST_FIELDS,
        **_columns_of_type("int", "page_offset", "http_status"),
        "body": "string",
    },
)

# Staging tables: an ingestion sequence number, the raw string columns and the extraction timestamp.

RETAIL_RECORDS = _staged_table_spec(
    "retail_records",
    "period",
    "stateid",
    "state_description",
    "sectorid",
    "sector_name",
    "sales",
    "price",
    "revenue",
    "sales_units",
    "price_units",
    "revenue_units",
)
GENERATION_RECORDS = _staged_table_spec(
    "generation_records",
    "period",
    "location",
    "state_description",
    "sectorid",
    "sector_description",
    "fueltypeid",
    "fuel_type_description",
    "generation",
    "generation_units",
)
INDICATOR_RECORDS = _staged_table_spec(
    "indicator_records", "indicator", "period_raw", "country", "value"
)

# Reference tables: the economies to load, which grow with the data, and the fuel codes, which do not.

FUEL_ATTRIBUTES = {
    "fuel_name": "string",
    "fuel_category": "string",
    "is_renewable": "boolean",
}
ECONOMIES = TableSpec(
    "economies",
    _columns_of_type(
        "string", "country_code", "country_name", "region", "income_group"
    ),
    key=("country_code",),
    required=("country_name",),
    lengths={"country_code": CODE_LENGTH},
)
FUEL_CODES = TableSpec(
    "fuel_codes",
    {"fuel_type_id": "string", **FUEL_ATTRIBUTES, "is_core": "boolean"},
    key=("fuel_type_id",),
)

# Star schema.

_PERIOD_PATTERNS = {"period": DASHED_LABEL}

DIM_TIME = TableSpec(
    "dim_time",
    {
        "time_id": "bigint",
        "period": "string",
        **_columns_of_type("int", "year", "month", "quarter"),
        "month_name": "string",
    },
    key=("time_id",),
    required=("period",),
    patterns=_PERIOD_PATTERNS,
)
DIM_SECTOR = TableSpec(
    "dim_sector",
    _columns_of_type("string", "sector_id", "sector_name"),
    key=("sector_id",),
    lengths={"sector_id": CODE_LENGTH},
)
DIM_FUEL_TYPE = TableSpec(
    "dim_fuel_type",
    {"fuel_id": "bigint", "fuel_type_id": "string", **FUEL_ATTRIBUTES},
    key=("fuel_type_id",),
    surrogate="fuel_id",
)
DIM_COUNTRY = TableSpec(
    "dim_country",
    {"country_id": "bigint", **ECONOMIES.columns},
    key=("country_code",),
    surrogate="country_id",
)
FACT_RETAIL = TableSpec(
    "fact_retail",
    {
        "period": "string",
        "time_id": "bigint",
        **_columns_of_type("string", "sector_id", "country_code"),
        "year": "int",
        **_columns_of_type("double", *MEASURES),
    },
    key=("period", "sector_id", "country_code"),
    lengths={"sector_id": CODE_LENGTH},
    patterns=_PERIOD_PATTERNS,
    by_period=True,
)
FACT_GENERATION = TableSpec(
    "fact_generation",
    {
        "period": "string",
        "time_id": "bigint",
        **_columns_of_type("string", "fuel_type_id", "country_code"),
        **FUEL_ATTRIBUTES,
        "net_generation_mwh": "double",
        "year": "int",
    },
    key=("period", "fuel_type_id", "country_code"),
    lengths={"fuel_type_id": CODE_LENGTH},
    patterns=_PERIOD_PATTERNS,
    by_period=True,
)
FACT_MACRO = TableSpec(
    "fact_macro",
    {
        "period": "string",
        **_columns_of_type("int", "year", "quarter", "month"),
        **_columns_of_type("string", "country_code", "country_name"),
        **_columns_of_type(
            "double", "cpi_pct_yoy", "industrial_prod_usd", "exchange_rate_lcu_usd"
        ),
        **_columns_of_type("double", "unemployment_rate", "gdp_current_usd_mn"),
    },
    key=("period", "country_code"),
    patterns=_PERIOD_PATTERNS,
    by_period=True,
)
DIMENSIONS = (DIM_TIME, DIM_SECTOR, DIM_FUEL_TYPE, DIM_COUNTRY)
FACTS = (FACT_RETAIL, FACT_GENERATION, FACT_MACRO)

# Names of previously loaded star schema tables in an input directory.
STORED_TABLE_NAMES = {
    DIM_COUNTRY: "stored_countries",
    FACT_RETAIL: "stored_retail",
    FACT_GENERATION: "stored_generation",
    FACT_MACRO: "stored_macro",
}

# Materialized views.

GENERATION_VIEW = TableSpec(
    "mv_generation_monthly",
    {
        "period": "string",
        **_columns_of_type("int", "year", "quarter"),
        "fuel_type_id": "string",
        **FUEL_ATTRIBUTES,
        "total_generation_mwh": "double",
        "record_count": "bigint",
    },
)
RETAIL_VIEW = TableSpec(
    "mv_retail_economic",
    {
        "period": "string",
        **_columns_of_type("int", "year", "quarter"),
        **_columns_of_type("string", "sector_id", "sector_name"),
        **_columns_of_type(
            "double", "avg_price_cents_kwh", "total_sales_mwh", "total_revenue_usd_mn"
        ),
        **_columns_of_type(
            "double", "avg_cpi_pct_yoy", "avg_gdp_usd_mn", "avg_unemployment_rate"
        ),
    },
)
WAREHOUSE_TABLES = (*DIMENSIONS, *FACTS, GENERATION_VIEW, RETAIL_VIEW)
