"""Which DuckDB statement checks which job."""

from __future__ import annotations

from tallyloom.plans import text_sql as t
from tallyloom.plans import weather_sql as w
from tallyloom.plans import workforce_sql as s


def oracle_queries() -> dict[str, str]:
    return {
        "staff_lines_parse": s.TYPED_STAFF_LINES_SQL,
        "staff_lines_quarantine": s.STAFF_QUARANTINE_SQL,
        "dept_lines_parse": s.CURRENT_DEPARTMENTS_SQL,
        "hire_date_normalize": s.HIRE_DATE_TEXTS_SQL,
        "employee_directory_upsert": s.EMPLOYEE_DIRECTORY_SQL,
        "employees_with_department": s.EMPLOYEES_WITH_DEPARTMENT_SQL,
        "dept_salary_total_report": s.SALARY_BY_DEPARTMENT_NAME_SQL,
        "dept_headcount_avg_report": s.HEADCOUNT_AND_MEAN_BY_DEPARTMENT_NAME_SQL,
        "dept_earliest_hire_report": s.EARLIEST_HIRE_BY_DEPARTMENT_NAME_SQL,
        "city_salary_total_report": s.SALARY_BY_CITY_SQL,
        "earns_more_than_manager_report": s.EARNING_MORE_THAN_MANAGER_SQL,
        "above_average_salary_report": s.ABOVE_COMPANY_MEAN_SQL,
        "name_prefix_dept_report": s.NAME_PREFIX_J_SQL,
        "top_salary_report": s.TOP_THREE_SALARIES_SQL,
        "total_income_ranking_report": s.TOTAL_INCOME_POSITIONS_SQL,
        "missing_manager_staff": s.MISSING_MANAGERS_SQL,
        "unknown_department_staff": s.UNKNOWN_DEPARTMENTS_SQL,
        "department_payroll_summary": s.PAYROLL_SUMMARY_BY_DEPARTMENT_NAME_SQL,
        "city_department_rollup": s.SALARY_ROLLUP_BY_CITY_AND_DEPARTMENT_SQL,
        "department_top_earners": s.TOP_THREE_PER_DEPARTMENT_NAME_SQL,
        "department_salary_above_average": s.ABOVE_DEPARTMENT_MEAN_SQL,
        "hire_cohort_counts": s.HIRE_COHORTS_SQL,
        "staff_department_counts_by_city": s.CITY_STAFFING_SQL,
        "managers_outearned_count": s.MANAGERS_OUTEARNED_SQL,
        "management_chains": s.MANAGEMENT_CHAINS_SQL,
        "intermediary_counts_for_pairs": s.PAIR_INTERMEDIARIES_SQL,
        "subtree_payroll": s.SUBTREE_PAYROLL_SQL,
        "org_level_payroll": s.ORG_LEVEL_PAYROLL_SQL,
        "department_salary_trend": s.DEPARTMENT_SALARY_TREND_SQL,
        "payroll_restatement_report": s.PAYROLL_RESTATEMENT_SQL,
        "weather_lines_parse": w.TYPED_READINGS_SQL,
        "weather_lines_quarantine": w.WEATHER_QUARANTINE_SQL,
        "yearly_min_temperature_job": w.YEARLY_ACCEPTED_MINIMUM_SQL,
        "yearly_mean_temperature_job": w.YEARLY_FLAGGED_MEAN_SQL,
        "yearly_mean_temperature_accepted": w.YEARLY_ACCEPTED_MEAN_SQL,
        "yearly_temperature_summary": w.YEARLY_SUMMARY_SQL,
        "station_yearly_temperature": w.STATION_YEAR_STATISTICS_SQL,
        "reading_quality_breakdown": w.QUALITY_CODES_BY_YEAR_SQL,
        "station_inventory": w.STATION_INVENTORY_SQL,
        "station_gap_report": w.STATION_GAPS_SQL,
        "temperature_trend_by_station": w.STATION_TRENDS_SQL,
        "weather_readings_table_write": w.PUBLISHED_READINGS_SQL,
        "late_reading_quarantine": w.LATE_READINGS_SQL,
        "streaming_yearly_min_temperature": w.YEARLY_ACCEPTED_MINIMUM_SQL,
        "streaming_station_daily_min": w.STATION_DAILY_MINIMUM_SQL,
        "weather_ingest_restartable": w.TYPED_READINGS_SQL,
        "outage_overlap_report": w.OUTAGE_OVERLAPS_SQL,
        "station_neighbour_check": w.STATION_NEIGHBOURS_SQL,
        "live_archive_reconciliation": w.LIVE_ARCHIVE_DIFFERENCES_SQL,
        "silent_station_alarm": w.SILENT_STATIONS_SQL,
        "user_activity_sessions": w.USER_SESSIONS_SQL,
        "word_count_plain": t.PLAIN_WORD_COUNTS_SQL,
        "corpus_line_stats": t.LINE_STATISTICS_SQL,
    }
