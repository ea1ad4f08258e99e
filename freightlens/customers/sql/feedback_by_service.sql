-- Ratings, perceived delay and complaints by service level.
SELECT
    service_level,
    count(*) AS feedback_count,
    count(*) FILTER (complaint) AS complaint_count,
    avg(rating) AS avg_rating,
    avg(delivery_time_vs_expected) AS avg_time_vs_expected
FROM (SELECT DISTINCT * FROM feedback)
GROUP BY service_level
