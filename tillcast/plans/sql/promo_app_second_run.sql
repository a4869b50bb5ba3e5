-- uses: matched_rows
SELECT date,
       count(*) FILTER (month(date) >= 6) AS stored_rows,
       count(*) * if(month(date) = 6, 2, 1) AS output_rows,
       count(*) FILTER (avg_tmpr_c > 25) * if(month(date) = 6, 2, 1) AS promo_rows
FROM matched_rows
GROUP BY date
