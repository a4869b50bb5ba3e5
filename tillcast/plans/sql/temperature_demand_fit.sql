-- uses: restaurant_days
SELECT restaurant_franchise_id, count(*) AS day_count,
       if(count(DISTINCT max_tmpr_c) > 1, round(regr_slope(orders, max_tmpr_c), 9), NULL) AS slope,
       if(count(DISTINCT max_tmpr_c) > 1, round(regr_intercept(orders, max_tmpr_c), 9), NULL) AS intercept,
       if(count(DISTINCT max_tmpr_c) > 1 AND count(DISTINCT orders) > 1, round(corr(orders, max_tmpr_c) ^ 2, 9), NULL)
           AS r_squared
FROM restaurant_days
GROUP BY restaurant_franchise_id
