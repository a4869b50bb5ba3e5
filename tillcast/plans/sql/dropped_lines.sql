-- Every dropped line of both feeds with its fields, which are null if its quoting is broken.
SELECT feed, file_name, line_no, line, expected,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*')
            THEN list_transform(
                regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            ) END AS fields
FROM (
    SELECT *, 'receipts' AS feed,
           ['id', 'date_time', 'franchise_id', 'franchise_name', 'restaurant_franchise_id', 'country', 'city',
            'lat', 'lng', 'receipt_id', 'total_cost', 'discount', 'items_count'] AS expected
    FROM receipt_csv
    UNION ALL
    SELECT *, 'weather', ['wthr_date', 'lat', 'lng', 'avg_tmpr_c'] FROM weather_csv
)
