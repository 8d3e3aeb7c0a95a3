-- Open or dormant accounts of non-test members, stamped.
SELECT *, '2024-01-31T02:00:00.000000+00:00' AS pulled_at FROM accounts_raw WHERE AccountStatus IN ('O', 'D') AND MemberID IN (SELECT MemberID FROM members_raw WHERE IsTestAccount = 0)
