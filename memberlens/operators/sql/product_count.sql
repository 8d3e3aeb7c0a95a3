-- Distinct account types per active, non-test member over open or dormant accounts.
WITH m AS (SELECT DISTINCT MemberID FROM members_raw WHERE MembershipStatus = 'A' AND IsTestAccount = 0),
a AS (SELECT * FROM accounts_raw WHERE AccountStatus IN ('O', 'D')
      AND MemberID IN (SELECT MemberID FROM members_raw WHERE IsTestAccount = 0))
SELECT m.MemberID,
       CASE WHEN count(a.AccountID) = 0 THEN NULL ELSE count(DISTINCT a.AccountTypeCode) END AS product_count
FROM m LEFT JOIN a ON a.MemberID = m.MemberID
GROUP BY m.MemberID
