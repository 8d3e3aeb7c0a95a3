-- Running-balance breaks per account over distinct complete rows.
WITH r AS (SELECT DISTINCT AccountID, TransactionDate, TransactionID, Amount, RunningBalance FROM txns_raw
           WHERE TransactionDate IS NOT NULL AND Amount IS NOT NULL AND RunningBalance IS NOT NULL),
l AS (SELECT *, lag(RunningBalance) OVER (PARTITION BY AccountID ORDER BY TransactionDate, TransactionID) AS prev FROM r),
b AS (SELECT *, prev IS NOT NULL AND RunningBalance - Amount <> prev AS is_break FROM l)
SELECT AccountID, count(*) AS checked_rows, count(*) FILTER (WHERE is_break) AS breaks,
       arg_min(TransactionID, (TransactionDate, TransactionID)) FILTER (WHERE is_break) AS first_break_id
FROM b GROUP BY AccountID
