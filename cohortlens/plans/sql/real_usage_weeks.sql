-- Usage rows that name an existing ISO week, with that week's Monday.
SELECT *
FROM (
    SELECT practice_id, is_part_week, iso_year * 100 + iso_week AS year_week,
        date_trunc('week', make_date(iso_year, 1, 4))::DATE + 7 * (iso_week - 1) AS week_start
    FROM practice_usage
    WHERE iso_year BETWEEN 1 AND 9998 AND iso_week BETWEEN 1 AND 53
)
WHERE yearweek(week_start) = year_week
