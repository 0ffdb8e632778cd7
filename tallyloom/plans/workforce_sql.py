"""DuckDB SQL stating what the workforce jobs return, used to test them.

Each constant is one query over the raw tables registered as views under
their table names (``staff_lines``, ``dept_lines``, ``contact_pairs``).
"""

# Trim characters U+0000 to U+0020 from both ends of a field.
_TRIM = r"nullif(regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')"
_INT = "CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS {t}) END"
_HIRE = "'^([0-9]{1,2})-([0-9]{1,2})月-([0-9]{4}|[0-9]{2})'"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


def _int(x: str, t: str = "BIGINT") -> str:
    return _INT.format(x=x, t=t)


def _hire(x: str) -> str:
    y_text = f"regexp_extract({x}, {_HIRE}, 3)"
    year = (
        f"(CASE WHEN length({y_text}) = 2 THEN 1950 + (((CAST({y_text} AS INT) - 50) % 100) + 100) % 100 "
        f"ELSE TRY_CAST({y_text} AS INT) END)"
    )
    month = f"CAST(regexp_extract({x}, {_HIRE}, 2) AS INT)"
    day = f"CAST(regexp_extract({x}, {_HIRE}, 1) AS INT)"
    return (
        f"CASE WHEN regexp_matches({x}, {_HIRE}) AND {year} BETWEEN 1 AND 9999 THEN "
        f"CAST(make_date({year}, 1, 1) + to_months({month} - 1) + to_days({day} - 1) AS DATE) END"
    )


STAFF_CTES = f"""
staff_rows AS (
  SELECT DISTINCT path, line_no, line FROM staff_lines
  WHERE coalesce({_trim('line')}, '') <> ''
),
staff_fields AS (
  SELECT path, line_no, line, len(string_split(line, ',')) AS n_fields,
    {_trim("string_split(line, ',')[1]")} AS f1, {_trim("string_split(line, ',')[2]")} AS f2,
    {_trim("string_split(line, ',')[3]")} AS f3, {_trim("string_split(line, ',')[4]")} AS f4,
    {_trim("string_split(line, ',')[5]")} AS f5, {_trim("string_split(line, ',')[6]")} AS f6,
    {_trim("string_split(line, ',')[7]")} AS f7, {_trim("string_split(line, ',')[8]")} AS f8
  FROM staff_rows
),
staff_parsed AS (
  SELECT path, line_no, {_int('f1')} AS empno, f2 AS ename, f3 AS job, {_int('f4')} AS mgr,
    {_hire('f5')} AS hiredate, {_int('f6')} AS sal, {_int('f7')} AS comm, {_int('f8', 'INT')} AS deptno
  FROM staff_fields
),
employees AS (
  SELECT * FROM staff_parsed WHERE empno IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY empno ORDER BY path DESC, line_no DESC) = 1
)"""

DEPT_CTES = f"""
dept_fields AS (
  SELECT DISTINCT path, line_no,
    {_trim("string_split(line, ',')[1]")} AS f1, {_trim("string_split(line, ',')[2]")} AS f2,
    {_trim("string_split(line, ',')[3]")} AS f3
  FROM dept_lines
),
dept_parsed AS (
  SELECT path, line_no, {_int('f1', 'INT')} AS deptno, f2 AS dname, f3 AS loc FROM dept_fields
  WHERE {_int('f1', 'INT')} IS NOT NULL
),
departments AS (
  SELECT deptno, dname, loc FROM dept_parsed
  QUALIFY row_number() OVER (PARTITION BY deptno ORDER BY path DESC, line_no DESC) = 1
)"""

BOTH = f"WITH {STAFF_CTES},\n{DEPT_CTES},\njoined AS (SELECT e.*, d.dname, d.loc FROM employees e JOIN departments d USING (deptno))\n"
STAFF = f"WITH {STAFF_CTES}\n"

TYPED_STAFF_LINES_SQL = STAFF + "SELECT path, line_no, empno, ename, job, mgr, hiredate, sal, comm, deptno FROM staff_parsed"

CURRENT_DEPARTMENTS_SQL = f"WITH {DEPT_CTES}\nSELECT deptno, dname, loc FROM departments"

HIRE_DATE_TEXTS_SQL = f"""
SELECT raw, {_hire('raw')} AS hiredate FROM (
  SELECT DISTINCT {_trim("string_split(line, ',')[5]")} AS raw FROM staff_lines
) WHERE raw IS NOT NULL"""

STAFF_QUARANTINE_SQL = STAFF + f"""
SELECT path, line_no, line, reason FROM (
  SELECT path, line_no, line, CASE
    WHEN n_fields <> 8 THEN 'field_count'
    WHEN {_int('f1')} IS NULL THEN 'bad_empno'
    WHEN (f4 IS NOT NULL AND {_int('f4')} IS NULL) OR (f6 IS NOT NULL AND {_int('f6')} IS NULL)
      OR (f7 IS NOT NULL AND {_int('f7')} IS NULL) OR (f8 IS NOT NULL AND {_int('f8', 'INT')} IS NULL) THEN 'bad_number'
    WHEN f5 IS NOT NULL AND ({_hire('f5')}) IS NULL THEN 'bad_date'
  END AS reason FROM staff_fields
) WHERE reason IS NOT NULL"""

EMPLOYEE_DIRECTORY_SQL = STAFF + "SELECT empno, ename, job, mgr, hiredate, sal, comm, deptno, path, line_no FROM employees"

EMPLOYEES_WITH_DEPARTMENT_SQL = BOTH + "SELECT empno, ename, sal, deptno, dname, loc FROM joined"

SALARY_BY_DEPARTMENT_NAME_SQL = BOTH + """
SELECT dname, CAST(sum(sal) AS BIGINT) AS total_sal FROM joined WHERE sal IS NOT NULL GROUP BY dname"""

HEADCOUNT_AND_MEAN_BY_DEPARTMENT_NAME_SQL = BOTH + """
SELECT dname, count(sal) AS headcount, CAST(sum(sal) // count(sal) AS BIGINT) AS avg_sal
FROM joined WHERE sal IS NOT NULL GROUP BY dname"""

EARLIEST_HIRE_BY_DEPARTMENT_NAME_SQL = BOTH + """
SELECT dname, empno, ename, hiredate FROM joined WHERE hiredate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dname ORDER BY hiredate, empno) = 1"""

SALARY_BY_CITY_SQL = BOTH + """
SELECT loc, CAST(sum(sal) AS BIGINT) AS total_sal FROM joined WHERE sal IS NOT NULL GROUP BY loc"""

EARNING_MORE_THAN_MANAGER_SQL = STAFF + """
SELECT e.empno, e.ename, e.sal, coalesce(m.sal, 0) AS mgr_sal
FROM employees e LEFT JOIN employees m ON e.mgr = m.empno
WHERE e.mgr IS NOT NULL AND e.sal IS NOT NULL AND e.sal > coalesce(m.sal, 0)"""

ABOVE_COMPANY_MEAN_SQL = STAFF + """
SELECT empno, ename, sal, a.avg_sal FROM employees,
  (SELECT CAST(sum(sal) // count(sal) AS BIGINT) AS avg_sal FROM employees) a
WHERE sal > a.avg_sal"""

NAME_PREFIX_J_SQL = f"WITH {STAFF_CTES},\n{DEPT_CTES}\n" + """
SELECT e.empno, e.ename, d.dname FROM employees e LEFT JOIN departments d ON e.deptno = d.deptno
WHERE starts_with(e.ename, 'J')"""

TOP_THREE_SALARIES_SQL = STAFF + """
SELECT CAST(rank AS INT) AS rank, empno, ename, sal FROM (
  SELECT row_number() OVER (ORDER BY sal DESC, empno) AS rank, empno, ename, sal FROM employees WHERE sal > 0
) WHERE rank <= 3"""

TOTAL_INCOME_POSITIONS_SQL = STAFF + """
SELECT CAST(row_number() OVER (ORDER BY total_income DESC NULLS LAST, empno) AS BIGINT) AS position,
  empno, ename, total_income
FROM (SELECT empno, ename, sal + coalesce(comm, 0) AS total_income FROM employees)"""

MISSING_MANAGERS_SQL = STAFF + """
SELECT e.empno, e.ename, e.mgr FROM employees e
WHERE e.mgr IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees m WHERE m.empno = e.mgr)"""

UNKNOWN_DEPARTMENTS_SQL = f"WITH {STAFF_CTES},\n{DEPT_CTES}\n" + """
SELECT e.empno, e.ename, e.deptno FROM employees e
WHERE e.deptno IS NULL OR NOT EXISTS (SELECT 1 FROM departments d WHERE d.deptno = e.deptno)"""

PAYROLL_SUMMARY_BY_DEPARTMENT_NAME_SQL = BOTH + """
SELECT dname, count(*) AS staff, count(sal) AS headcount, CAST(sum(sal) AS BIGINT) AS total_sal,
  CAST(CASE WHEN count(sal) > 0 THEN sum(sal) // count(sal) END AS BIGINT) AS avg_sal,
  min(sal) AS min_sal, max(sal) AS max_sal, min(hiredate) AS earliest_hire
FROM joined GROUP BY dname"""

SALARY_ROLLUP_BY_CITY_AND_DEPARTMENT_SQL = BOTH + """
SELECT CASE grouping(loc, dname) WHEN 0 THEN 'department' WHEN 1 THEN 'city' ELSE 'all' END AS level,
  loc, dname, count(*) AS employees, CAST(sum(sal) AS BIGINT) AS total_sal
FROM joined WHERE sal IS NOT NULL GROUP BY ROLLUP (loc, dname)"""

TOP_THREE_PER_DEPARTMENT_NAME_SQL = BOTH + """
SELECT dname, CAST(rank AS INT) AS rank, empno, ename, sal FROM (
  SELECT dname, row_number() OVER (PARTITION BY dname ORDER BY sal DESC, empno) AS rank, empno, ename, sal
  FROM joined WHERE sal > 0
) WHERE rank <= 3"""

ABOVE_DEPARTMENT_MEAN_SQL = BOTH + """
SELECT j.empno, j.ename, j.dname, j.sal, a.dept_avg FROM joined j JOIN (
  SELECT dname, CAST(sum(sal) // count(sal) AS BIGINT) AS dept_avg FROM joined WHERE sal IS NOT NULL GROUP BY dname
) a ON j.dname IS NOT DISTINCT FROM a.dname
WHERE j.sal IS NOT NULL AND j.sal > a.dept_avg"""

HIRE_COHORTS_SQL = BOTH + """
SELECT CAST(year(hiredate) AS INT) AS hire_year, dname, count(*) AS hires, CAST(sum(sal) AS BIGINT) AS total_sal
FROM joined WHERE hiredate IS NOT NULL GROUP BY ALL"""

CITY_STAFFING_SQL = f"WITH {STAFF_CTES},\n{DEPT_CTES}\n" + """
SELECT d.loc, count(*) AS departments, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS employees
FROM departments d LEFT JOIN (SELECT deptno, count(*) AS n FROM employees GROUP BY deptno) s USING (deptno)
GROUP BY d.loc"""

MANAGERS_OUTEARNED_SQL = STAFF + """
SELECT e.mgr, count(*) AS reports, count(*) FILTER (WHERE e.sal > coalesce(m.sal, 0)) AS earning_more
FROM employees e LEFT JOIN employees m ON e.mgr = m.empno
WHERE e.mgr IS NOT NULL AND e.sal IS NOT NULL AND e.mgr <> e.empno
GROUP BY e.mgr"""

_CHAIN_CTES = STAFF_CTES + """,
parents AS (
  SELECT e.empno, p.empno AS parent FROM employees e LEFT JOIN employees p ON e.mgr = p.empno
),
walk AS (
  SELECT empno, [empno] AS chain, parent AS nxt FROM parents
  UNION ALL
  SELECT w.empno, list_append(w.chain, w.nxt), p.parent
  FROM walk w JOIN parents p ON p.empno = w.nxt
  WHERE NOT list_contains(w.chain, w.nxt)
),
chains AS (
  SELECT empno, chain, CAST(len(chain) - 1 AS INT) AS depth, nxt IS NOT NULL AS cyclic FROM walk
  QUALIFY row_number() OVER (PARTITION BY empno ORDER BY len(chain) DESC) = 1
)"""

MANAGEMENT_CHAINS_SQL = f"WITH RECURSIVE {_CHAIN_CTES}\nSELECT empno, chain, depth, cyclic FROM chains"

PAIR_INTERMEDIARIES_SQL = f"WITH RECURSIVE {_CHAIN_CTES}\n" + """
SELECT p.pair_id, p.emp_a, p.emp_b,
  CAST(CASE WHEN a.chain IS NULL OR b.chain IS NULL THEN NULL
       WHEN a.chain[2] IS NOT DISTINCT FROM b.chain[2] THEN 0
       ELSE len(a.chain) + len(b.chain) - 2 * len(list_intersect(a.chain, b.chain)) - 1 END AS INT) AS intermediaries
FROM contact_pairs p
LEFT JOIN (SELECT * FROM chains WHERE NOT cyclic) a ON p.emp_a = a.empno
LEFT JOIN (SELECT * FROM chains WHERE NOT cyclic) b ON p.emp_b = b.empno"""

SUBTREE_PAYROLL_SQL = f"WITH RECURSIVE {_CHAIN_CTES}\n" + """
SELECT ancestor AS empno, count(*) AS headcount, CAST(coalesce(sum(e.sal), 0) AS BIGINT) AS total_sal
FROM (SELECT empno, unnest(chain) AS ancestor FROM chains WHERE NOT cyclic) c JOIN employees e USING (empno)
GROUP BY ancestor"""

ORG_LEVEL_PAYROLL_SQL = f"WITH RECURSIVE {_CHAIN_CTES}\n" + """
SELECT c.depth, count(*) AS employees, count(e.sal) AS salaried, CAST(sum(e.sal) AS BIGINT) AS total_sal,
  CAST(CASE WHEN count(e.sal) > 0 THEN sum(e.sal) // count(e.sal) END AS BIGINT) AS avg_sal
FROM chains c JOIN employees e USING (empno) WHERE NOT c.cyclic GROUP BY c.depth"""

# Every employee's record at every year-end, looked up one by one.
YEAR_END_CTES = f"""
WITH {STAFF_CTES.replace("staff_lines", "staff_revisions")},
{DEPT_CTES},
versions AS (
  SELECT DISTINCT p.*, r.effective_on, TRY_CAST(regexp_extract(path, '([0-9]{{4}})[.]csv$', 1) AS INT) AS delivered
  FROM staff_parsed p JOIN staff_revisions r USING (path, line_no)
  WHERE empno IS NOT NULL AND r.effective_on IS NOT NULL
),
years AS (
  SELECT CAST(unnest(generate_series(min(year(effective_on)), max(year(effective_on)))) AS INT) AS year FROM versions
),
known AS (SELECT y.year, v.* FROM years y JOIN versions v ON year(v.effective_on) <= y.year),
current_records AS (
  SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY year, empno ORDER BY effective_on DESC, path DESC, line_no DESC) = 1
),
first_records AS (
  SELECT * FROM known WHERE delivered <= year
  QUALIFY row_number() OVER (PARTITION BY year, empno ORDER BY effective_on DESC, path DESC, line_no DESC) = 1
),
current_payroll AS (
  SELECT year, dname, count(*) AS headcount, CAST(sum(sal) AS BIGINT) AS total_sal
  FROM current_records JOIN departments USING (deptno) WHERE sal IS NOT NULL GROUP BY year, dname
),
first_payroll AS (
  SELECT year, dname, count(*) AS headcount, CAST(sum(sal) AS BIGINT) AS total_sal
  FROM first_records JOIN departments USING (deptno) WHERE sal IS NOT NULL GROUP BY year, dname
)
"""

DEPARTMENT_SALARY_TREND_SQL = YEAR_END_CTES + """
SELECT c.year, c.dname, c.headcount, c.total_sal, c.total_sal - b.total_sal AS change
FROM current_payroll c LEFT JOIN current_payroll b ON b.year = c.year - 1 AND b.dname IS NOT DISTINCT FROM c.dname"""

PAYROLL_RESTATEMENT_SQL = YEAR_END_CTES + """
SELECT coalesce(f.year, c.year) AS year, coalesce(f.dname, c.dname) AS dname,
  coalesce(f.headcount, 0), coalesce(f.total_sal, 0), coalesce(c.headcount, 0), coalesce(c.total_sal, 0),
  coalesce(c.total_sal, 0) - coalesce(f.total_sal, 0) AS restated
FROM first_payroll f FULL JOIN current_payroll c ON f.year = c.year AND f.dname IS NOT DISTINCT FROM c.dname"""
