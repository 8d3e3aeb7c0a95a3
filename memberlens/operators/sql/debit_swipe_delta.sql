-- POS debits in [as_of - 30 d, inf) minus those in [as_of - 60 d, as_of - 30 d); null when both are 0.
WITH m AS (SELECT DISTINCT MemberID FROM members_raw WHERE MembershipStatus = 'A' AND IsTestAccount = 0),
t AS (SELECT * FROM txns_raw WHERE TransactionDate >= TIMESTAMPTZ '2023-11-02 00:00:00+00' AND IsReversed = false
      AND MemberID IN (SELECT MemberID FROM members_raw WHERE IsTestAccount = 0)),
s AS (SELECT MemberID,
             count(*) FILTER (WHERE TransactionDate >= TIMESTAMPTZ '2024-01-01 02:00:00+00') AS l,
             count(*) FILTER (WHERE TransactionDate >= TIMESTAMPTZ '2023-12-02 02:00:00+00'
                              AND TransactionDate < TIMESTAMPTZ '2024-01-01 02:00:00+00') AS p
      FROM t WHERE Amount < 0 AND ChannelCode = 'POS' GROUP BY MemberID)
SELECT m.MemberID, CASE WHEN s.l + s.p > 0 THEN s.l - s.p END AS debit_swipe_delta
FROM m LEFT JOIN s ON s.MemberID = m.MemberID
