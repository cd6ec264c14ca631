SELECT club_id, week_start,
    count(cohort_week) AS members,
    count(*) FILTER (cohort_week = week_start) AS new_members,
    count(*) FILTER (is_active) AS active_members,
    active_members / nullif(members, 0) AS participation
FROM member_weeks
GROUP BY club_id, week_start
