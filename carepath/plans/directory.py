"""Look-ups on the organisation dimensions: department and provider search.

Contains-searches ignore case.  An empty search text matches every row whose
searched name is present; a NULL name never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.text import not_deleted, text_contains
from carepath.sources.tables import Tables

DEPARTMENT_COLUMNS = ["department_id", "department_name", "specialty", "location_id", "location_name",
                      "service_area_id", "facility_id"]
PROVIDER_COLUMNS = ["provider_id", "provider_name", "first_name", "last_name", "provider_type"]

# Default search texts of the runners.
DEFAULT_DEPARTMENT_TEXT = "behavioral"
DEFAULT_LAST_NAME_TEXT = "ve"
DEFAULT_FIRST_NAME_TEXT = "o"


def department_search(t: Tables, text: str) -> DataFrame:
    """Departments whose name contains ``text`` (case ignored), all columns unchanged."""
    return t.department.filter(F.coalesce(text_contains("department_name", text), F.lit(False))) \
        .select(*DEPARTMENT_COLUMNS)


def provider_name_search(t: Tables, last: str, first: str) -> DataFrame:
    """Providers whose last name contains ``last`` and first name contains ``first`` (case ignored)."""
    cond = text_contains("last_name", last) & text_contains("first_name", first)
    return t.provider.filter(F.coalesce(cond, F.lit(False))).select(*PROVIDER_COLUMNS)


SESSION_COLUMNS = ["provider_number", "provider_name", "start_date", "end_date", "clinic_sessions",
                   "provider_key", "create_timestamp", "create_user", "modify_timestamp", "modify_user"]


def active_clinic_sessions(sessions: DataFrame) -> DataFrame:
    """Clinic sessions whose ``delete_ind`` is not set (NULL counts as not deleted), newest first.

    ``sessions`` holds one row per provider session block with its audit
    columns.  The sort is the report's presentation order: start date and end
    date descending, then provider name.
    """
    return (sessions.filter(not_deleted("delete_ind")).select(*SESSION_COLUMNS)
            .orderBy(F.col("start_date").desc(), F.col("end_date").desc(), F.col("provider_name")))


def run_department_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_search(Tables(spark, tables_dir), DEFAULT_DEPARTMENT_TEXT)


def run_provider_name_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_name_search(Tables(spark, tables_dir), DEFAULT_LAST_NAME_TEXT, DEFAULT_FIRST_NAME_TEXT)


DEPARTMENT_SEARCH_SQL = """
SELECT department_id, department_name, specialty, location_id, location_name, service_area_id, facility_id
FROM department WHERE contains(lower(department_name), 'behavioral')
"""

PROVIDER_NAME_SEARCH_SQL = """
SELECT provider_id, provider_name, first_name, last_name, provider_type
FROM provider WHERE contains(lower(last_name), 've') AND contains(lower(first_name), 'o')
"""
