WITH sums AS (
    SELECT specialty, count(*) AS ratings, sum(facts)::BIGINT AS rating_facts,
        sum(rating) AS points, sum(rating * facts) AS fact_points
    FROM (
        SELECT specialty, feedbackid, rating, count(*) AS facts FROM satisfaction_facts GROUP BY ALL
    )
    WHERE specialty IS NOT NULL AND rating IS NOT NULL
    GROUP BY specialty
)
SELECT specialty, ratings, rating_facts,
    (sign(points) * ((200 * abs(points) + ratings) // (2 * ratings)) * 0.01)::DECIMAL(12, 2)
        AS avg_rating_once,
    (sign(fact_points) * ((200 * abs(fact_points) + rating_facts) // (2 * rating_facts)) * 0.01)
        ::DECIMAL(12, 2) AS avg_rating_reported
FROM sums
