"""Default settings for the standard reports."""

from datetime import datetime

FOCUS_COUNTRY = "Italy"
FOCUS_DATASET = "italy"
COMPARED_COUNTRIES = ("Italy", "Sweden")
COMPARED_DATASETS = ("italy", "sweden")
REPORTED_YEARS = range(2021, 2025)

# The database and collections that the dashboards read.
DATABASE = "spark"
YEARLY_RESULT = "query_1"
MONTHLY_RESULT = "query_2"

# Dashboard time ranges (inclusive) and the minimum carbon-free share for a grid to be shown as clean.
YEARLY_TIME_RANGE = (datetime(2020, 7, 5, 12), datetime(2025, 6, 29, 12))
MONTHLY_TIME_RANGE = (datetime(2021, 1, 1), datetime(2024, 12, 1))
CLEAN_CFE_THRESHOLD = 80.0
