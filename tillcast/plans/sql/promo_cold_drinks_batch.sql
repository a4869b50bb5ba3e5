-- uses: promo_cold_drinks_stream
SELECT * FROM promo_cold_drinks_stream
