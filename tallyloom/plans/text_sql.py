"""DuckDB SQL stating what the pattern-free text jobs return, used to test them.

Jobs with removal patterns have no entry: the patterns are Java regular
expressions, which DuckDB's engine does not evaluate the same way.
"""

_LINES = "(SELECT DISTINCT path, line_no, line FROM text_lines)"

PLAIN_WORD_COUNTS_SQL = rf"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM {_LINES}
) GROUP BY word"""

LINE_STATISTICS_SQL = rf"""
SELECT path, count(*) AS lines,
  count(*) FILTER (WHERE regexp_full_match(line, '[ \t\n\r\f]*')) AS blank,
  CAST(sum(len(regexp_extract_all(line, '[^ \t\n\r\f]+'))) AS BIGINT) AS tokens,
  CAST(max(length(line)) AS INT) AS max_chars
FROM {_LINES} GROUP BY path"""

DELIVERY_AUDIT_SQL = """
SELECT 'staff_lines' AS table_name, sum(c) AS n_rows, count(*) AS n_lines, sum(c) - count(*) AS n_copies,
  count(*) FILTER (WHERE v > 1) AS n_conflicts
FROM (SELECT count(*) AS c, count(DISTINCT line) AS v FROM staff_lines GROUP BY path, line_no)
UNION ALL
SELECT 'dept_lines', sum(c), count(*), sum(c) - count(*), count(*) FILTER (WHERE v > 1)
FROM (SELECT count(*) AS c, count(DISTINCT line) AS v FROM dept_lines GROUP BY path, line_no)
UNION ALL
SELECT 'weather_lines', sum(c), count(*), sum(c) - count(*), count(*) FILTER (WHERE v > 1)
FROM (SELECT count(*) AS c, count(DISTINCT (line, received_at)) AS v FROM weather_lines GROUP BY path, line_no)
UNION ALL
SELECT 'text_lines', sum(c), count(*), sum(c) - count(*), count(*) FILTER (WHERE v > 1)
FROM (SELECT count(*) AS c, count(DISTINCT line) AS v FROM text_lines GROUP BY path, line_no)"""
