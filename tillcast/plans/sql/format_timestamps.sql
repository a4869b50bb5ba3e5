SELECT id, receipt_id, date_time,
       strftime(date_time, '%Y-%m-%d') AS date_text,
       strftime(date_time, '%Y-%m-%d %H:%M:%S') AS date_time_text
FROM receipts
