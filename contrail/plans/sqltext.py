"""Building blocks for the reference SQL texts (DuckDB dialect).

They mirror the Spark expressions in :mod:`contrail.functions.parsing`, so
that the SQL states the same readings of the landed text.
"""

from __future__ import annotations


def num(col: str, typ: str = "INTEGER") -> str:
    """Decimal text as an integer truncated toward zero, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN TRY_CAST(regexp_extract({col}, '^([+-]?)', 1) || '0' || "
        f"regexp_extract({col}, '^[+-]?([0-9]*)', 1) AS {typ}) END)"
    )


def code(col: str) -> str:
    """An airport code without surrounding white space, upper-cased."""
    return f"upper(trim({col}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"


def ymd(col: str) -> str:
    """A real yyyy-MM-dd date, else NULL."""
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({col} AS DATE) END)"


def hhmm(col: str) -> str:
    """A valid hhmm (one to four digits, value 0 to 2400) as an integer, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{1,4}}') AND TRY_CAST({col} AS INTEGER) <= 2400 "
        f"THEN TRY_CAST({col} AS INTEGER) END)"
    )


def completed_cte(source: str = "ontime") -> str:
    """CTE body: typed completed flights of the landed on-time table."""
    return f"""
    SELECT *,
           {ymd('flight_date')} AS t_flight_date,
           {hhmm('crs_dep_time')} AS t_hhmm,
           {num('dep_del15')} AS t_dep_del15,
           {num('arr_del15')} AS t_arr_del15,
           {num('arr_delay')} AS t_arr_delay
    FROM {source}
    WHERE {num('cancelled')} = 0 AND {num('diverted')} = 0
      AND {num('dep_del15')} IS NOT NULL AND {num('arr_del15')} IS NOT NULL"""


def pct(flag: str) -> str:
    """Integer part of (1 - mean flag) x 100."""
    return f"CAST(TRUNC((1 - AVG({flag})) * 100) AS INTEGER)"
