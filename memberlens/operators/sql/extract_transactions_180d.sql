-- Non-reversed transactions of non-test members from 2023-08-04 00:00 UTC on, stamped.
SELECT *, '2024-01-31T02:00:00.000000+00:00' AS pulled_at FROM txns_raw
WHERE TransactionDate >= TIMESTAMPTZ '2023-08-04 00:00:00+00' AND IsReversed = false AND MemberID IN (SELECT MemberID FROM members_raw WHERE IsTestAccount = 0)
