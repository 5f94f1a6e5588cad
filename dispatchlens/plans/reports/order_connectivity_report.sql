WITH
-- include plans/reports/wide_report.sql
SELECT * FROM wide_report
