-- Members with an ACH or payroll-like credit in the 90-day extract (true, else null).
WITH m AS (SELECT DISTINCT MemberID FROM members_raw WHERE MembershipStatus = 'A' AND IsTestAccount = 0),
t AS (SELECT * FROM txns_raw WHERE TransactionDate >= TIMESTAMPTZ '2023-11-02 00:00:00+00' AND IsReversed = false
      AND MemberID IN (SELECT MemberID FROM members_raw WHERE IsTestAccount = 0)),
d AS (SELECT DISTINCT MemberID FROM t WHERE Amount > 0
      AND (ChannelCode = 'ACH' OR coalesce(regexp_matches(Description, 'PAYROLL|DIRECT[\t\n\x0B\f\r\x{85}\p{Z}]+DEP|DIR[\t\n\x0B\f\r\x{85}\p{Z}]*DEP|ACH[\t\n\x0B\f\r\x{85}\p{Z}]+CREDIT', 'i'), false)))
SELECT m.MemberID, CASE WHEN d.MemberID IS NOT NULL THEN true END AS has_direct_deposit
FROM m LEFT JOIN d ON d.MemberID = m.MemberID
