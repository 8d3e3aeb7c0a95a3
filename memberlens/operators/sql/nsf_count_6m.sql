-- Fee descriptions per member in the 180-day extract; null when none match.
WITH m AS (SELECT DISTINCT MemberID FROM members_raw WHERE MembershipStatus = 'A' AND IsTestAccount = 0),
t AS (SELECT * FROM txns_raw WHERE TransactionDate >= TIMESTAMPTZ '2023-08-04 00:00:00+00' AND IsReversed = false
      AND MemberID IN (SELECT MemberID FROM members_raw WHERE IsTestAccount = 0)),
n AS (SELECT MemberID, count(*) AS c FROM t WHERE regexp_matches(Description, 'NSF|NON.SUFFICIENT|INSUFFICIENT[\t\n\x0B\f\r\x{85}\p{Z}]+FUNDS|OVERDRAFT[\t\n\x0B\f\r\x{85}\p{Z}]+FEE', 'i') GROUP BY MemberID)
SELECT m.MemberID, n.c AS nsf_count_6m FROM m LEFT JOIN n ON n.MemberID = m.MemberID
