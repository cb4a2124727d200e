-- Control figures of both editions.
SELECT edition, year_week, scope, measure, count(*) AS row_count, count(DISTINCT practice_id) AS practices,
    sum(numerator)::BIGINT AS numerator_total, sum(denominator)::BIGINT AS denominator_total,
    sum(rate) AS value_total, sum(uci) AS uci_total
FROM (SELECT * FROM first_edition UNION ALL SELECT * FROM second_edition)
GROUP BY ALL
