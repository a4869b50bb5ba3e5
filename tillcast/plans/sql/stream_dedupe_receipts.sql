SELECT DISTINCT * FROM receipts
