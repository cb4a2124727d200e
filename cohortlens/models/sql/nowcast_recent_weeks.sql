-- The last eight weeks' counts, grown by the factors by which earlier weeks grew.
WITH aged AS (
    SELECT year_week, (row_number() OVER (ORDER BY year_week DESC) - 1)::INTEGER AS weeks_old FROM reporting_weeks
), delays AS (
    SELECT * FROM arrival_delays JOIN aged USING (year_week)
), factors AS (
    SELECT category, step, coalesce(
        sum(indicators) FILTER (weeks_old > step AND delay_weeks <= step + 1)
            / sum(indicators) FILTER (weeks_old > step AND delay_weeks <= step),
        1
    ) AS factor
    FROM (SELECT *, unnest(range(8)) AS step FROM delays)
    GROUP BY ALL
), grown AS (
    SELECT category, year_week, weeks_old, product(factor) AS growth
    FROM aged JOIN factors ON step >= weeks_old
    GROUP BY ALL
), seen AS (
    SELECT category, year_week, sum(indicators)::BIGINT AS arrived
    FROM delays
    WHERE delay_weeks <= weeks_old
    GROUP BY ALL
)
SELECT category, year_week, weeks_old, coalesce(arrived, 0) AS observed, growth, observed * growth AS projected
FROM grown LEFT JOIN seen USING (category, year_week)
