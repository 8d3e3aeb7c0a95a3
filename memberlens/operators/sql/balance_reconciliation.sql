-- Each account's CurrentBalance against the RunningBalance of its latest transaction.
WITH latest AS (
  SELECT AccountID,
         arg_max(RunningBalance, (TransactionDate, TransactionID)) AS last_running_balance,
         arg_max(TransactionID, (TransactionDate, TransactionID)) AS last_transaction_id
  FROM txns_raw WHERE TransactionDate IS NOT NULL AND RunningBalance IS NOT NULL
  GROUP BY AccountID)
SELECT a.AccountID, a.CurrentBalance AS current_balance, l.last_running_balance, l.last_transaction_id,
       a.CurrentBalance - l.last_running_balance AS difference,
       CASE WHEN a.CurrentBalance IS NULL THEN 'no_balance'
            WHEN l.last_running_balance IS NULL THEN 'no_transactions'
            WHEN a.CurrentBalance - l.last_running_balance = 0 THEN 'match'
            ELSE 'mismatch' END AS status
FROM accounts_raw a LEFT JOIN latest l ON l.AccountID = a.AccountID
