SELECT *, TIMESTAMP '2024-01-01 00:00:00' AS loaded_timestamp FROM staging_transactions
