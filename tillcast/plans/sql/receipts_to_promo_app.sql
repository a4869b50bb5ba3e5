-- uses: matched_rows
SELECT date, count(*) AS stored_rows, count(*) AS output_rows, count(*) FILTER (avg_tmpr_c > 25) AS promo_rows,
       sum(net_cost) AS stored_net_cost, sum(net_cost) AS output_net_cost
FROM matched_rows
GROUP BY date
