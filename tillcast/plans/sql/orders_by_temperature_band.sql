-- uses: matched_rows
SELECT country, band_top, order_size, count(*) AS matched_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY country, band_top) AS share, avg(net_cost) AS mean_net_cost
FROM (SELECT *, ceil(avg_tmpr_c / 5)::BIGINT * 5 AS band_top FROM matched_rows)
GROUP BY country, band_top, order_size
