-- uses: enrich_receipts_batch
SELECT id::VARCHAR AS id, franchise_id, franchise_name, restaurant_franchise_id, country, city, lat, lng,
       date, avg_tmpr_c,
       "Erroneous"::INT AS erroneous_orders, "Tiny"::INT AS tiny_orders, "Small"::INT AS small_orders,
       "Medium"::INT AS medium_orders, "Large"::INT AS large_orders,
       most_popular_order_type, receipt_id, total_cost, discount, real_total_cost, items_count, order_size,
       avg_tmpr_c > 25 AS promo_cold_drinks
FROM enrich_receipts_batch
