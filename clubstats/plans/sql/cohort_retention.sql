SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS weeks_since,
    count(*) AS observed, count(*) FILTER (is_active) AS active, active / observed AS retention
FROM member_weeks
WHERE cohort_week IS NOT NULL
GROUP BY 1, 2
