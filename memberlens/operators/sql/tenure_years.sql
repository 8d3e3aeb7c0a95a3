-- Years of membership at 2024-01-31 02:00 UTC of each active, non-test member.
SELECT MemberID,
       round(floor((epoch_us(TIMESTAMPTZ '2024-01-31 02:00:00+00') - epoch_us(MembershipOpenDate)) / 86400000000.0) / 365.25, 4) AS tenure_years
FROM (SELECT DISTINCT MemberID, MembershipOpenDate FROM members_raw
      WHERE MembershipStatus = 'A' AND IsTestAccount = 0) m
