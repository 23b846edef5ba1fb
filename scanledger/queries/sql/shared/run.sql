-- The time that queries stamp rows with.
SELECT TIMESTAMP '2024-07-01 00:00:00' AS now
