SELECT restaurant_franchise_id,
       first_value(restaurant_franchise_id) OVER (
           PARTITION BY nfc_normalize(lower(trim(restaurant_franchise_id, ' ')))
           ORDER BY count(*) DESC, restaurant_franchise_id
       ) AS usual_id,
       count(*) AS receipt_rows
FROM receipts
WHERE restaurant_franchise_id IS NOT NULL
GROUP BY restaurant_franchise_id
