"""DuckDB SQL equivalents of the ``profile`` operators, used by the jobs' ``sql`` modules."""

from __future__ import annotations

from collections.abc import Sequence

MISSING_MARKERS_SQL = "(SELECT term FROM word_lists WHERE list_name = 'missing')"


def _unpivot_sql(
    table: str, numeric: Sequence[str], text: Sequence[str], key: str, marks: str
) -> str:
    selects = [
        f"SELECT {key} '{name}' AS column_name, NULL::VARCHAR AS word, "
        f"if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS x FROM {table}"
        for name in numeric
    ] + [
        f"SELECT {key} '{name}' AS column_name, "
        f"if({name}::VARCHAR IN {marks}, NULL, {name}::VARCHAR) AS word, NULL::DOUBLE AS x "
        f"FROM {table}"
        for name in text
    ]
    if not key:
        # Add a null row per column so that an empty table still reports all of its columns.
        selects.append(f"SELECT unnest({[*numeric, *text]}), NULL, NULL")
    return "(" + "\nUNION ALL ".join(selects) + ")"


def describe_sql(
    table: str,
    numeric: Sequence[str],
    text: Sequence[str] = (),
    key: str | None = None,
    marks: str = "(NULL)",
) -> str:
    """Build a query equivalent to ``describe``, treating text values in ``marks`` as missing."""
    key = f"{key}," if key else ""
    return f"""
    SELECT {key} column_name, count(x) + count(word) AS value_count,
        if(list_contains({list(text)}, column_name), count(DISTINCT word), NULL) AS distinct_count,
        first(word ORDER BY uses DESC, word) FILTER (word IS NOT NULL) AS top_value,
        max(uses) FILTER (word IS NOT NULL) AS top_count,
        avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
        quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
        max(x) AS max_value
    FROM (
        SELECT *, count(*) OVER (PARTITION BY {key} column_name, word) AS uses
        FROM {_unpivot_sql(table, numeric, text, key, marks)}
    )
    GROUP BY {key} column_name
    """


def moments_sql(table: str, numeric: Sequence[str], key: str) -> str:
    """Build a query equivalent to ``moments``."""
    return f"""
    SELECT {key}, column_name, value_count, mean_value, min_value, max_value, std_value
    FROM ({describe_sql(table, numeric, key=key)}) WHERE {key} IS NOT NULL
    """
