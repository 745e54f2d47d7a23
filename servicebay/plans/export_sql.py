"""Reference SQL (DuckDB dialect) for the upload-log jobs."""

from __future__ import annotations

from ..schema import VISIT_TEXT_COLUMNS
from .cleaning_sql import _WS, CLEANED_VISITS_SQL, VISIT_EXPORTS_SQL

_KNOWN = ", ".join(f"'{c}'" for c in VISIT_TEXT_COLUMNS)
_NAME = f"replace(replace(regexp_replace(raw_header, '^{_WS}+|{_WS}+$', '', 'g'), ' ', '_'), '?', '')"

EXPORT_HEADERS_SQL = f"""
SELECT file_id, CAST(position AS INTEGER) AS position, raw_header, {_NAME} AS column_name,
       coalesce({_NAME} IN ({_KNOWN}), false) AS known
FROM (SELECT file_id, unnest(header) AS raw_header, unnest(generate_series(1, len(header))) AS position
      FROM export_files)
"""

FILE_REPORT_SQL = f"""
WITH l AS (SELECT file_id, count(*) AS n, count(DISTINCT line_no) AS landed FROM visit_records GROUP BY 1),
     h AS (SELECT file_id, count(*) FILTER (WHERE NOT known) AS unknown FROM ({EXPORT_HEADERS_SQL}) GROUP BY 1)
SELECT f.file_id, f.workshop_code, f.declared_rows, coalesce(l.landed, 0) AS landed_lines,
       coalesce(l.n, 0) - coalesce(l.landed, 0) AS repeated_lines,
       f.declared_rows - coalesce(l.landed, 0) AS missing_lines, coalesce(h.unknown, 0) AS unknown_headers,
       f.declared_rows - coalesce(l.landed, 0) = 0 AND coalesce(h.unknown, 0) = 0 AS is_valid
FROM export_files f LEFT JOIN l USING (file_id) LEFT JOIN h USING (file_id)
"""

WORKSHOP_CONSISTENCY_SQL = f"""
WITH v AS (SELECT c.Workshop_Location, CAST(c.Date AS DATE) AS d, w.*
           FROM ({CLEANED_VISITS_SQL}) c JOIN export_files f USING (file_id) JOIN workshops w USING (workshop_code))
SELECT w.workshop_code, count(v.d) AS lines,
       count(*) FILTER (WHERE v.Workshop_Location IS NOT NULL AND v.Workshop_Location <> lower(v.location_name))
           AS location_mismatches,
       count(*) FILTER (WHERE v.d < v.opened_on) AS before_opening,
       count(*) FILTER (WHERE v.closed_on IS NOT NULL AND v.d > v.closed_on) AS after_closing
FROM workshops w LEFT JOIN v USING (workshop_code) GROUP BY w.workshop_code
"""

CURRENT_VISITS_SQL = f"""
SELECT * EXCLUDE (pe, fr, rn) FROM (
  SELECT v.*, f.period_end AS pe, f.received_at AS fr,
         row_number() OVER (PARTITION BY v.Job_Card_No
                            ORDER BY f.period_end DESC, f.received_at DESC, v.file_id DESC, v.line_no DESC) AS rn
  FROM ({VISIT_EXPORTS_SQL}) v JOIN export_files f USING (file_id)
  WHERE v.Job_Card_No IS NOT NULL)
WHERE rn = 1
"""
