"""Reference SQL definitions of the exact queries, in the DuckDB dialect.

Each `sql/<name>.sql` file sits next to the query's code and defines its result as simply as
possible, ignoring scalability. The tests validate the Spark results against these definitions.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}

# Single-argument macros available in the SQL files. `$` is the placeholder for the column.
_SQL_MACROS = {
    "read_date": r"""CAST(CASE
        WHEN regexp_full_match(rtrim(left(trim($, ' '), 10), ' '),
                '\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?') AND left(trim($, ' '), 4) <> '0000'
            THEN try_strptime(replace(rtrim(left(trim($, ' '), 10), ' '), '/', '-'), '%Y-%m-%d')
        WHEN regexp_full_match(trim($, ' '), '\d\d?/\d\d?/\d{4}')
                AND right(trim($, ' '), 4) <> '0000'
            THEN try_strptime(trim($, ' '), '%d/%m/%Y')
        END AS DATE)""",
    "read_number": r"""(CASE
        WHEN regexp_full_match($, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast($ AS DOUBLE)) THEN try_cast($ AS DOUBLE) END)""",
    "product_key": r"(CASE WHEN regexp_full_match($, ' *\d+ *') THEN try_cast($ AS BIGINT) END)",
    "in_colones": "(CASE WHEN currency = 'CRC' THEN $ ELSE $ * fx_rate END)",
    "reportable": "(CASE WHEN currency = 'CRC' OR (currency = 'USD' AND fx_rate > 0) THEN $ END)",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)")
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_definition_names() -> list[str]:
    """Return the names of all SQL definitions, including shared subqueries."""
    return sorted(_SQL_FILES)


def build_sql_definition(name: str) -> str:
    """Build one SQL statement for query `name`, with dependencies as CTEs and macros expanded."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_definitions(name).items()
    )
    statement = f"WITH {ctes}\nSELECT * FROM {name}"
    return _MACRO_CALL_PATTERN.sub(
        lambda match: _SQL_MACROS[match[1]].replace("$", match[2]), statement
    )


def _resolve_definitions(name: str) -> dict[str, str]:
    """Return the SQL for a definition and its transitive dependencies, in dependency order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    for table in _TABLE_NAME_PATTERN.findall(sql):
        if table in _SQL_FILES and table not in dependencies:
            dependencies |= _resolve_definitions(table)
    return dependencies | {name: sql}
