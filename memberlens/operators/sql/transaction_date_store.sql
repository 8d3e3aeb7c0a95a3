-- The 180-day extract with its UTC transaction date.
SELECT *, CAST(TransactionDate AT TIME ZONE 'UTC' AS DATE) AS txn_date FROM txns_raw
WHERE TransactionDate >= TIMESTAMPTZ '2023-08-04 00:00:00+00' AND IsReversed = false AND MemberID IN (SELECT MemberID FROM members_raw WHERE IsTestAccount = 0)
