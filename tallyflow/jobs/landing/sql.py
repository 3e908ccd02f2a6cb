"""DuckDB SQL equivalents of the landing jobs. Raw file parsing is checked against Python's ``csv``."""

from tallyflow.operators.profile_sql import MISSING_MARKERS_SQL
from tallyflow.schemas import TABLES

MISSING_VALUES = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({name} IS NULL) AS null_count,
        count(*) FILTER ({name} IN {MISSING_MARKERS_SQL}) AS marked_count,
        count({name}) FILTER ({name} NOT IN {MISSING_MARKERS_SQL}) AS value_count
    FROM {table}
    """
    for table in ("cricket_matches", "activity_logs", "content_metadata", "forum_posts")
    for name, dtype in TABLES[table].items()
    if dtype == "string"
)
