-- uses: placed_receipts
WITH arrivals AS (
    SELECT id // 65536 AS id_range, date_time, count(*) AS copies, sum(net_cost) AS revenue,
           row_number() OVER (PARTITION BY id // 65536 ORDER BY id, date_time) AS place,
           least(10, place - 1, count(*) OVER (PARTITION BY id // 65536) - place) AS reach
    FROM placed_receipts
    WHERE id IS NOT NULL AND date_time IS NOT NULL
    GROUP BY id, date_time
), timed AS (
    SELECT *, list_sort(list(epoch_us(date_time)) OVER (
        PARTITION BY id_range ORDER BY place ROWS BETWEEN reach PRECEDING AND reach FOLLOWING
    ))[reach + 1] - epoch_us(date_time) AS microseconds_behind
    FROM arrivals
), judged AS (
    SELECT *, microseconds_behind / 60e6 AS behind, abs(behind) <= 90 * 1440 AS is_sound FROM timed
)
SELECT delay_minutes, coalesce(sum(copies), 0)::BIGINT AS late_rows,
       coalesce(sum(copies), 0) / (SELECT sum(copies) FROM judged WHERE is_sound) AS late_share,
       coalesce(sum(revenue), 0) AS late_net_revenue,
       (SELECT coalesce(sum(copies), 0)::BIGINT FROM judged WHERE NOT is_sound) AS clock_faults
FROM unnest([0, 1, 10, 60, 360, 1440, 10080, 43200]) AS delays(delay_minutes)
LEFT JOIN (FROM judged WHERE is_sound) ON behind > delay_minutes
GROUP BY delay_minutes
