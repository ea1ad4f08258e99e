-- All drivers scored and ranked on safety and efficiency.
WITH scored AS (
    SELECT
        driver_id,
        count(*) AS trips_count,
        avg(hard_brakes) AS avg_hard_brakes,
        avg(hard_accels) AS avg_hard_accels,
        avg(speeding_events) AS avg_speeding_events,
        avg(miles / nullif(fuel_used, 0)) AS avg_mpg,
        avg(route_efficiency) AS avg_route_efficiency,
        avg(idle_time) AS avg_idle_time,
        avg(delivery_time_vs_estimate) AS avg_time_vs_estimate,
        0.4 * (1 - avg_hard_brakes / 10) + 0.3 * (1 - avg_hard_accels / 10)
            + 0.3 * (1 - avg_speeding_events / 5) AS safety_score,
        0.5 * avg_route_efficiency + 0.3 * (1 - avg_idle_time / 60)
            + 0.2 * (1 - avg_time_vs_estimate / 60) AS efficiency_score,
        0.6 * safety_score + 0.4 * efficiency_score AS composite_score
    FROM (SELECT DISTINCT * FROM trips)
    WHERE driver_id IS NOT NULL
    GROUP BY driver_id
)
SELECT
    *,
    rank() OVER (ORDER BY round(composite_score, 9) DESC NULLS LAST) AS driver_rank,
    (round(safety_score, 9) < 0.7 OR round(efficiency_score, 9) < 0.7) IS TRUE AS needs_training
FROM scored
