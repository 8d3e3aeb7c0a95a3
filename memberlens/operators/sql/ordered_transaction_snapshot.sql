-- The 180-day extract numbered by member, account, date and id (nulls first).
SELECT row_number() OVER (ORDER BY MemberID NULLS FIRST, AccountID NULLS FIRST, TransactionDate NULLS FIRST, TransactionID NULLS FIRST) AS position,
       TransactionID, MemberID, AccountID, TransactionDate
FROM txns_raw WHERE TransactionDate >= TIMESTAMPTZ '2023-08-04 00:00:00+00' AND IsReversed = false AND MemberID IN (SELECT MemberID FROM members_raw WHERE IsTestAccount = 0)
