-- The weather rows with a valid date and a position, with that date and their cell.
SELECT *,
       CASE WHEN wthr_date BETWEEN 10000000 AND 99999999
            THEN try(make_date(wthr_date // 10000, wthr_date // 100 % 100, wthr_date % 100)) END AS date,
       round(lat::DECIMAL(18, 9), 2)::DOUBLE AS cell_lat,
       round(lng::DECIMAL(18, 9), 2)::DOUBLE AS cell_lng
FROM weather
WHERE date IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
