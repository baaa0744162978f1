"""Reference SQL (DuckDB) for the delivered-line audits, used as test oracles."""

_CLEAN = (
    "WITH cleaned AS (SELECT file_name, line_no, line, "
    "CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '') "
    "ELSE regexp_replace(line, '\\r$', '') END AS text FROM csv_drops), "
    "headers AS (SELECT file_name, text AS header FROM cleaned WHERE line_no = 1), "
    "joined AS (SELECT c.*, h.header FROM cleaned c LEFT JOIN headers h ON c.file_name = h.file_name) "
)

# Every line that is not a copy of its file's header, cleaned.
DROP_HEADER_ROWS_SQL = (_CLEAN + "SELECT file_name, line_no, text AS line FROM joined "
                        "WHERE text IS DISTINCT FROM header")

_NF = ("(length(regexp_replace(text, '\"[^\"]*\"', '', 'g')) - "
       "length(replace(regexp_replace(text, '\"[^\"]*\"', '', 'g'), ',', '')) + 1)")
_NH = "len(string_split(header, ','))"

# Per delivered file: shape counts of its lines.
FILE_FORMAT_AUDIT_SQL = (
    _CLEAN + "SELECT file_name, "
    "coalesce(bool_or(CASE WHEN line_no = 1 THEN string_split(header, ',')[-1] = 'Response' END), false) AS labelled, "
    "CAST(count(*) AS BIGINT) AS lines, "
    "CAST(count_if(text IS NOT DISTINCT FROM header) AS BIGINT) AS header_lines, "
    "CAST(count_if(text = '' AND text IS DISTINCT FROM header) AS BIGINT) AS blank_lines, "
    f"CAST(count_if(text IS DISTINCT FROM header AND text <> '' AND {_NF} < {_NH}) AS BIGINT) AS short_lines, "
    f"CAST(count_if(text IS DISTINCT FROM header AND text <> '' AND {_NF} > {_NH}) AS BIGINT) AS long_lines, "
    "CAST(count_if(suffix(line, chr(13))) AS BIGINT) AS cr_lines, "
    "coalesce(bool_or(CASE WHEN line_no = 1 THEN prefix(line, chr(65279)) END), false) AS has_bom "
    "FROM joined GROUP BY file_name"
)
