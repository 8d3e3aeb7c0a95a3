-- Child rows with a null or dangling member/account reference, per relation.
SELECT 'account_member' AS relation, count(*) AS checked_rows, count(*) FILTER (WHERE c.MemberID IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE c.MemberID IS NOT NULL AND c.MemberID NOT IN (SELECT MemberID FROM members_raw WHERE MemberID IS NOT NULL)) AS orphan_rows
FROM accounts_raw c
UNION ALL
SELECT 'txn_account' AS relation, count(*) AS checked_rows, count(*) FILTER (WHERE c.AccountID IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE c.AccountID IS NOT NULL AND c.AccountID NOT IN (SELECT AccountID FROM accounts_raw WHERE AccountID IS NOT NULL)) AS orphan_rows
FROM txns_raw c
UNION ALL
SELECT 'txn_member' AS relation, count(*) AS checked_rows, count(*) FILTER (WHERE c.MemberID IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE c.MemberID IS NOT NULL AND c.MemberID NOT IN (SELECT MemberID FROM members_raw WHERE MemberID IS NOT NULL)) AS orphan_rows
FROM txns_raw c
UNION ALL
SELECT 'login_member' AS relation, count(*) AS checked_rows, count(*) FILTER (WHERE c.MemberID IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE c.MemberID IS NOT NULL AND c.MemberID NOT IN (SELECT MemberID FROM members_raw WHERE MemberID IS NOT NULL)) AS orphan_rows
FROM logins_raw c
