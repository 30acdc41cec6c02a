"""DuckDB reference queries for the CSV loading jobs. The tests compare each job's output with its query's result."""

from cohortforge.functions.csv import NULL_TOKENS
from cohortforge.plans.cleaning_sql import trim_sql
from cohortforge.sources.deliveries import NUMERIC_COLUMNS, REQUIRED_COLUMNS

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'


def _split_fields_sql(line_expr: str) -> str:
    raw_fields = f"regexp_extract_all({line_expr} || ',', '({_CSV_FIELD_PATTERN}),', 1)"
    return f"""list_transform({raw_fields}, lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f))"""


_HEADERS = f"""
    SELECT DISTINCT file_name,
        list_transform({_split_fields_sql("text")}, lambda name: replace(lower({trim_sql("name")}), ' ', '_')) AS header
    FROM (SELECT *, regexp_replace(line_text, '^\\x{{feff}}', '') AS text FROM export_lines)
    WHERE line_no = 1 AND text <> ''"""

_REQUIRED_COLUMNS_VALUES = ", ".join(
    f"('{kind}', {list(columns)})" for kind, columns in REQUIRED_COLUMNS.items()
)

HEADER_CHECK = f"""
WITH files AS (
    SELECT file_name, count(DISTINCT line_no) FILTER (line_no > 1 AND line_text <> '') AS data_lines
    FROM export_lines GROUP BY ALL
),
described AS (
    SELECT file_name, kind, coalesce(header, []) AS header, coalesce(required, []) AS required, data_lines
    FROM files LEFT JOIN ({_HEADERS}) USING (file_name)
    LEFT JOIN (VALUES {_REQUIRED_COLUMNS_VALUES}) kinds(kind, required) ON starts_with(file_name, kind || '_')
)
SELECT file_name, kind, header,
    list_sort(list_filter(required, lambda name: name NOT IN header)) AS missing,
    list_sort(list_distinct(list_filter(header, lambda name: name NOT IN required))) AS extra,
    kind IS NOT NULL AND list_has_all(header, required) AS usable,
    data_lines
FROM described"""


def _build_load_query(kind: str) -> str:
    def build_column_sql(name: str) -> str:
        raw_value = f"fields[list_position(header, '{name}')]"
        if name in NUMERIC_COLUMNS:
            number = f"try_cast({trim_sql(raw_value)} AS DOUBLE)"
            is_decimal = f"regexp_full_match({trim_sql(raw_value)}, '[-+0-9.eE]+')"
            return f"CASE WHEN status = 'ok' AND {is_decimal} AND isfinite({number}) THEN {number} END AS {name}"
        return f"CASE WHEN status = 'ok' AND {raw_value} NOT IN {NULL_TOKENS} THEN {raw_value} END AS {name}"

    return f"""
SELECT file_name, line_no, status, {", ".join(map(build_column_sql, REQUIRED_COLUMNS[kind]))}
FROM (
    SELECT *, CASE
        WHEN header IS NULL OR NOT list_has_all(header, {list(REQUIRED_COLUMNS[kind])}) THEN 'bad_header'
        WHEN len(fields) > len(header) OR NOT regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN 'malformed'
        ELSE 'ok' END AS status
    FROM (SELECT DISTINCT *, {_split_fields_sql("line_text")} AS fields FROM export_lines)
    LEFT JOIN ({_HEADERS}) USING (file_name)
    WHERE starts_with(file_name, '{kind}_') AND line_no > 1 AND line_text <> ''
)"""


LOADED_SALES = _build_load_query("sales")
LOADED_CUSTOMERS = _build_load_query("customers")
LOADED_PRODUCTS = _build_load_query("products")
