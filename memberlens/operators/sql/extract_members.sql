-- Active, non-test members with every column but the test flag, stamped.
SELECT * EXCLUDE (IsTestAccount), '2024-01-31T02:00:00.000000+00:00' AS pulled_at FROM members_raw WHERE MembershipStatus = 'A' AND IsTestAccount = 0
