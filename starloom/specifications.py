"""Reference SQL specifications for validating job output on data that fits on one machine.

Each `sql/<name>.sql` next to a job's code is a DuckDB query over the raw tables. It may reference
other specifications by name and use the macros below, written as `{macro argument}`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SPACE = r"[\t-\r\x85\p{Z}]"

_SQL_MACROS = {
    "trim": rf"regexp_replace(@, '^{_SPACE}+|{_SPACE}+$', '', 'g')",
    "squeeze": rf"regexp_replace(@, '{_SPACE}+', ' ', 'g')",
    "trimmed": "CASE WHEN {trim @} NOT IN ('', 'nan', 'NaN', 'None') THEN {trim @} END",
    "untrimmed": "CASE WHEN {trim @} NOT IN ('', 'nan', 'NaN', 'None') THEN @ END",
    "first_int": "TRY_CAST(regexp_extract(@, '[0-9]+') AS INTEGER)",
    "numeral": r"regexp_extract({trim @}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')",
    "timestamp": """CASE WHEN left({trim @}, 4) BETWEEN '1678' AND '2261' AND regexp_full_match(
        {trim @}, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
        THEN TRY_CAST({trim @} AS TIMESTAMP) END""",
    "date_key": "CAST(strftime(@, '%Y%m%d') AS INTEGER)",
    "key_date": "CAST(strptime(CAST(@ AS VARCHAR), '%Y%m%d') AS DATE)",
    "digits": "regexp_replace(@, '[^0-9]', '', 'g')",
    "phone": """CASE WHEN length(@) = 10 OR length(@) = 11 AND @ LIKE '1%'
        THEN @[-10:-8] || '-' || @[-7:-5] || '-' || @[-4:] ELSE nullif(@, '') END""",
    "staff_id": """CASE WHEN regexp_full_match(@, 'STAFF[0-9]+') AND length(@) < 10
        THEN 'STAFF' || lpad(substr(@, 6), 5, '0') ELSE @ END""",
    "total": "CAST(coalesce(sum(@), 0) AS DECIMAL(38, 2))",
    "line_value": "CAST(@.unit_price AS DECIMAL(24, 2)) * @.quantity",
}


def names() -> list[str]:
    """Return the sorted names of all specifications, covering both jobs and shared steps."""
    return sorted(_texts())


def get_specification_sql(name: str) -> str:
    """Return a self-contained DuckDB query for the named specification."""
    if name not in _texts():
        raise KeyError(f"there is no specification {name!r}")
    return inline_dependencies(f"SELECT * FROM {name}")


def inline_dependencies(query: str) -> str:
    """Prepend the specifications that `query` depends on as CTEs and expand all macros."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{_texts()[name]})"
        for name in _resolve_dependencies(query)
    ]
    return _expand_macros("WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})")


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(query: str) -> list[str]:
    """Return the specifications that `query` transitively depends on, in topological order."""
    direct_deps = [
        name for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query) if name in _texts()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_texts()[name]), name)
        )
    )


def _expand_macros(sql: str) -> str:
    """Expand macros from right to left, so that inner macros are expanded before outer ones."""
    while matches := list(re.finditer(r"\{(\w+) ", sql)):
        last_match = matches[-1]
        depth = 1
        end = matches[-1].end()
        while depth:
            depth += {"{": 1, "}": -1}.get(sql[end], 0)
            end += 1
        expansion = _SQL_MACROS[last_match[1]].replace(
            "@", sql[last_match.end() : end - 1]
        )
        sql = sql[: last_match.start()] + expansion + sql[end:]
    return sql
