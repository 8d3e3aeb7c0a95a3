-- Exact medians of the numeric features before imputation.
WITH nontest AS (SELECT DISTINCT MemberID FROM members_raw WHERE IsTestAccount = 0),
mem AS (SELECT MemberID, MembershipOpenDate FROM members_raw WHERE MembershipStatus = 'A' AND IsTestAccount = 0),
acct AS (SELECT * FROM accounts_raw WHERE AccountStatus IN ('O', 'D') AND MemberID IN (SELECT MemberID FROM nontest)),
t180 AS (SELECT * FROM txns_raw WHERE TransactionDate >= TIMESTAMPTZ '2023-08-04 00:00:00+00' AND IsReversed = false
         AND MemberID IN (SELECT MemberID FROM nontest)),
t90 AS (SELECT * FROM t180 WHERE TransactionDate >= TIMESTAMPTZ '2023-11-02 00:00:00+00'),
pc AS (SELECT MemberID, count(DISTINCT AccountTypeCode) AS n FROM acct GROUP BY MemberID),
dd AS (SELECT DISTINCT MemberID FROM t90 WHERE Amount > 0
       AND (ChannelCode = 'ACH' OR coalesce(regexp_matches(Description, 'PAYROLL|DIRECT[\t\n\x0B\f\r\x{85}\p{Z}]+DEP|DIR[\t\n\x0B\f\r\x{85}\p{Z}]*DEP|ACH[\t\n\x0B\f\r\x{85}\p{Z}]+CREDIT', 'i'), false))),
lg AS (SELECT MemberID, count(*) AS n FROM logins_raw WHERE LoginDate >= TIMESTAMPTZ '2023-11-02 02:00:00+00' GROUP BY MemberID),
fb AS (SELECT AccountID, RunningBalance AS v FROM (
        SELECT AccountID, RunningBalance, row_number() OVER (PARTITION BY AccountID ORDER BY TransactionDate, TransactionID) AS rn
        FROM t90 WHERE RunningBalance IS NOT NULL AND AccountID IS NOT NULL) x WHERE rn = 1),
fa AS (SELECT AccountID, Amount AS v FROM (
        SELECT AccountID, Amount, row_number() OVER (PARTITION BY AccountID ORDER BY TransactionDate, TransactionID) AS rn
        FROM t90 WHERE Amount IS NOT NULL AND AccountID IS NOT NULL) x WHERE rn = 1),
opening AS (SELECT a.AccountID, fb.v - fa.v AS opening_balance
            FROM (SELECT DISTINCT AccountID FROM t90 WHERE AccountID IS NOT NULL) a
            LEFT JOIN fb ON fb.AccountID = a.AccountID LEFT JOIN fa ON fa.AccountID = a.AccountID),
bt AS (SELECT acct.MemberID,
              CAST(round(coalesce(sum(acct.CurrentBalance), 0)
                         - coalesce(sum(coalesce(o.opening_balance, acct.CurrentBalance)), 0), 2) AS DOUBLE) AS v
       FROM acct LEFT JOIN opening o ON o.AccountID = acct.AccountID GROUP BY acct.MemberID),
nsf AS (SELECT MemberID, count(*) AS n FROM t180 WHERE regexp_matches(Description, 'NSF|NON.SUFFICIENT|INSUFFICIENT[\t\n\x0B\f\r\x{85}\p{Z}]+FUNDS|OVERDRAFT[\t\n\x0B\f\r\x{85}\p{Z}]+FEE', 'i') GROUP BY MemberID),
sw AS (SELECT MemberID,
              count(*) FILTER (WHERE TransactionDate >= TIMESTAMPTZ '2024-01-01 02:00:00+00') AS l,
              count(*) FILTER (WHERE TransactionDate >= TIMESTAMPTZ '2023-12-02 02:00:00+00'
                               AND TransactionDate < TIMESTAMPTZ '2024-01-01 02:00:00+00') AS p
       FROM t90 WHERE Amount < 0 AND ChannelCode = 'POS' GROUP BY MemberID),
pre AS (
  SELECT mem.MemberID,
         round(floor((epoch_us(TIMESTAMPTZ '2024-01-31 02:00:00+00') - epoch_us(mem.MembershipOpenDate)) / 86400000000.0) / 365.25, 4) AS tenure_years,
         CAST(pc.n AS DOUBLE) AS product_count,
         CASE WHEN dd.MemberID IS NOT NULL THEN true END AS has_direct_deposit,
         CAST(lg.n AS DOUBLE) AS login_freq_90d,
         bt.v AS avg_balance_trend,
         CAST(nsf.n AS DOUBLE) AS nsf_count_6m,
         CAST(CASE WHEN sw.l + sw.p > 0 THEN sw.l - sw.p END AS DOUBLE) AS debit_swipe_delta
  FROM mem
  LEFT JOIN pc ON pc.MemberID = mem.MemberID
  LEFT JOIN dd ON dd.MemberID = mem.MemberID
  LEFT JOIN lg ON lg.MemberID = mem.MemberID
  LEFT JOIN bt ON bt.MemberID = mem.MemberID
  LEFT JOIN nsf ON nsf.MemberID = mem.MemberID
  LEFT JOIN sw ON sw.MemberID = mem.MemberID),
med AS (SELECT median(tenure_years) AS tenure_years, median(product_count) AS product_count,
               median(login_freq_90d) AS login_freq_90d, median(avg_balance_trend) AS avg_balance_trend,
               median(nsf_count_6m) AS nsf_count_6m, median(debit_swipe_delta) AS debit_swipe_delta FROM pre)
SELECT * FROM med
