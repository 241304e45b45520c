-- Whole hundredths keep the rounding exact; DuckDB divides decimals as doubles.
SELECT specialty,
    (sign(sum(rating)) * ((200 * abs(sum(rating)) + count(rating)) // nullif(2 * count(rating), 0))
        * 0.01)::DECIMAL(12, 2) AS avg_rating
FROM satisfaction_facts
WHERE specialty IS NOT NULL
GROUP BY specialty
ORDER BY avg_rating DESC NULLS FIRST, specialty
