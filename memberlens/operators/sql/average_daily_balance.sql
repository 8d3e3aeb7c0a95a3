-- Balance of each account on each of the 90 days before the run date, day by day.
WITH known AS (
  SELECT DISTINCT AccountID, TransactionID, TransactionDate, RunningBalance FROM txns_raw
  WHERE TransactionDate IS NOT NULL AND RunningBalance IS NOT NULL),
closing AS (
  SELECT AccountID, CAST(TransactionDate AS DATE) AS day,
         arg_max(RunningBalance, (TransactionDate, TransactionID)) AS balance
  FROM known GROUP BY ALL),
days AS (
  SELECT AccountID, CAST(d AS DATE) AS day
  FROM (SELECT DISTINCT AccountID FROM known), generate_series(DATE '2023-11-02', DATE '2024-01-30', INTERVAL 1 DAY) AS g(d)),
daily AS (
  SELECT days.AccountID, days.day, closing.balance
  FROM days ASOF JOIN closing ON days.AccountID = closing.AccountID AND days.day >= closing.day),
sums AS (
  SELECT AccountID, COUNT(*) AS n, CAST(SUM(balance * 100) AS HUGEINT) AS cents,
         MIN(balance) AS lowest, COUNT(*) FILTER (balance < 0) AS overdrawn
  FROM daily GROUP BY AccountID)
SELECT AccountID, n AS days_counted,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(15,2)) AS average_daily_balance,
       lowest AS lowest_balance, overdrawn AS overdrawn_days
FROM sums
