-- Profiles under age INT, name STRING; malformed lines flagged; blank lines skipped.
WITH p AS (
  SELECT file_name, line_no, body,
         COALESCE(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS ok
  FROM profile_lines WHERE trim(body) <> ''
)
SELECT file_name, line_no,
       CASE WHEN ok AND json_type(body, '$.age') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(body, '$.age') AS INTEGER) END AS age,
       CASE WHEN ok AND json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS name,
       NOT ok AS malformed
FROM p
