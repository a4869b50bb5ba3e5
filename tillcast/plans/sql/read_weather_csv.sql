-- uses: loaded_weather
SELECT * EXCLUDE (feed, line, bad_columns),
       CASE WHEN wthr_date BETWEEN 10000000 AND 99999999
            THEN try(make_date(wthr_date // 10000, wthr_date // 100 % 100, wthr_date % 100)) END AS date,
       len(bad_columns)::INT AS bad_fields
FROM loaded_weather
