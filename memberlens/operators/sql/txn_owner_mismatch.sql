-- Transactions whose MemberID differs from their account's non-null owner.
SELECT DISTINCT t.TransactionID, t.AccountID, t.MemberID AS txn_member_id, a.MemberID AS owner_member_id
FROM txns_raw t JOIN accounts_raw a ON a.AccountID = t.AccountID
WHERE a.MemberID IS NOT NULL AND a.MemberID <> t.MemberID
