"""Warehouse reference data: sectors, fuels, indicators, measures and the reporting calendar."""

from gridmart.functions.periods import Calendar

CALENDAR = Calendar("2022-01", "2024-12")

# The economy whose electricity price is the baseline for cross-country analyses.
HOME_ECONOMY = "US"

# Consumer sectors by code. ALL is the total of the other sectors and is stored alongside them.
SECTORS = {
    "ALL": "All Sectors",
    "RES": "Residential",
    "COM": "Commercial",
    "IND": "Industrial",
}
TOTAL_SECTOR = "ALL"
INDUSTRIAL_SECTOR = "IND"
CONSUMER_SECTORS = ("RES", "COM", "IND")

# Producer sector code for electric utilities, the only sector in the generation fact table.
UTILITY_PRODUCERS = 1

# Fuels reported by the electricity service: (code, name, category, is renewable, recognized by the scheduled load).
FUELS = (
    ("COL", "Coal", "Fossil", False, True),
    ("NG", "Natural Gas", "Fossil", False, True),
    ("NUC", "Nuclear", "Nuclear", False, True),
    ("WND", "Wind", "Renewable", True, True),
    ("SUN", "Solar", "Renewable", True, True),
    ("HYC", "Hydroelectric", "Renewable", True, True),
    ("GEO", "Geothermal", "Renewable", True, True),
    ("OTH", "Other", "Other", False, True),
    ("PET", "Petroleum", "Fossil", False, False),
    ("OOG", "Other Gas", "Fossil", False, False),
    ("WAS", "Waste", "Renewable", True, False),
    ("BIO", "Biomass", "Renewable", True, False),
    ("TSN", "All Sources", "Other", False, False),
)

# Maps each macroeconomic indicator to its fact table column.
INDICATORS = {
    "cpi": "cpi_pct_yoy",
    "gdp": "gdp_current_usd_mn",
    "industrial": "industrial_prod_usd",
    "unemployment": "unemployment_rate",
    "exchange_rate": "exchange_rate_lcu_usd",
}
MACRO_MEASURES = tuple(INDICATORS.values())

# Maps each retail field from the electricity service to its fact table column.
RETAIL_FIELDS = {
    "price": "price_cents_kwh",
    "sales": "retail_sales_mwh",
    "revenue": "revenue_million_usd",
}
RETAIL_MEASURES = tuple(RETAIL_FIELDS.values())
MEASURES = RETAIL_MEASURES + MACRO_MEASURES

# Maximum lengths of the period and of the area, sector or fuel code in a fact table key.
PERIOD_LENGTH = 7
CODE_LENGTH = 5

# Default values for an unknown region or income group, and for an unlisted fuel.
UNKNOWN = "Unknown"
OTHER_FUEL = "Other"
