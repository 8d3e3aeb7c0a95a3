-- Logins at or after 2023-11-02 02:00 UTC per active, non-test member; null when none.
WITH m AS (SELECT DISTINCT MemberID FROM members_raw WHERE MembershipStatus = 'A' AND IsTestAccount = 0),
l AS (SELECT MemberID, count(*) AS n FROM logins_raw WHERE LoginDate >= TIMESTAMPTZ '2023-11-02 02:00:00+00' GROUP BY MemberID)
SELECT m.MemberID, l.n AS login_freq_90d FROM m LEFT JOIN l ON l.MemberID = m.MemberID
