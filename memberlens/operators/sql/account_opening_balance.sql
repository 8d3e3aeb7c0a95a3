-- Opening balance of each account with a 90-day transaction: first balance minus first amount.
WITH t90 AS (SELECT * FROM txns_raw WHERE TransactionDate >= TIMESTAMPTZ '2023-11-02 00:00:00+00' AND IsReversed = false
        AND MemberID IN (SELECT MemberID FROM members_raw WHERE IsTestAccount = 0)),
fb AS (SELECT AccountID, RunningBalance AS v FROM (
        SELECT AccountID, RunningBalance, row_number() OVER (PARTITION BY AccountID ORDER BY TransactionDate, TransactionID) AS rn
        FROM t90 WHERE RunningBalance IS NOT NULL AND AccountID IS NOT NULL) x WHERE rn = 1),
fa AS (SELECT AccountID, Amount AS v FROM (
        SELECT AccountID, Amount, row_number() OVER (PARTITION BY AccountID ORDER BY TransactionDate, TransactionID) AS rn
        FROM t90 WHERE Amount IS NOT NULL AND AccountID IS NOT NULL) x WHERE rn = 1),
opening AS (SELECT a.AccountID, fb.v - fa.v AS opening_balance
            FROM (SELECT DISTINCT AccountID FROM t90 WHERE AccountID IS NOT NULL) a
            LEFT JOIN fb ON fb.AccountID = a.AccountID LEFT JOIN fa ON fa.AccountID = a.AccountID)
SELECT AccountID, opening_balance FROM opening
