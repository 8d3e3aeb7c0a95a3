-- Rows and nulls of every column of the three source tables.
SELECT 'members_raw' AS table_name, column_name, (SELECT count(*) FROM members_raw) AS row_count, null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM members_raw) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'accounts_raw' AS table_name, column_name, (SELECT count(*) FROM accounts_raw) AS row_count, null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM accounts_raw) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'txns_raw' AS table_name, column_name, (SELECT count(*) FROM txns_raw) AS row_count, null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM txns_raw) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
