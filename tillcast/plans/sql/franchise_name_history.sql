WITH winners AS (
    SELECT franchise_id, franchise_name, date, count(*) AS printed
    FROM (SELECT *, date_time::DATE AS date FROM receipts)
    WHERE date IS NOT NULL AND franchise_id IS NOT NULL AND franchise_name IS NOT NULL
    GROUP BY franchise_id, date, franchise_name
    QUALIFY row_number() OVER (PARTITION BY franchise_id, date ORDER BY count(*) DESC, franchise_name) = 1
), traded AS (
    SELECT * FROM winners
    WINDOW chain AS (PARTITION BY franchise_id ORDER BY date)
    QUALIFY coalesce(least(date - lag(date) OVER chain, lead(date) OVER chain - date), 0) <= 365
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY franchise_id ORDER BY date)
              - row_number() OVER (PARTITION BY franchise_id, franchise_name ORDER BY date) AS run
    FROM traded
), established AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY franchise_id, franchise_name, run) AS run_days FROM runs)
    QUALIFY run_days >= least(3, max(run_days) OVER (PARTITION BY franchise_id))
), compared AS (
    SELECT *, lag(franchise_name) OVER (PARTITION BY franchise_id ORDER BY date) AS name_before FROM established
), periods AS (
    SELECT *,
           count(*) FILTER (franchise_name IS DISTINCT FROM name_before)
               OVER (PARTITION BY franchise_id ORDER BY date)::INT AS period_no
    FROM compared
)
SELECT franchise_id, period_no, franchise_name, min(date) AS first_date, max(date) AS last_date,
       sum(printed)::BIGINT AS receipt_rows
FROM periods
GROUP BY ALL
