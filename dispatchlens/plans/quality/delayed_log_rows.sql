WITH
-- include plans/quality/log_arrivals.sql
SELECT * EXCLUDE (delay) FROM arrivals WHERE delay BETWEEN 3600000000 AND 86400000000
