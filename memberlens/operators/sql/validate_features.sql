-- Quality checks of every stored feature version, with the overall verdict.
WITH k AS (SELECT feature_date, MemberID, count(*) AS n FROM feature_versions GROUP BY feature_date, MemberID),
base AS (SELECT feature_date, count(*) AS rows_all, count(*) FILTER (WHERE MemberID IS NULL) AS null_ids,
                count(MemberID) AS keyed, count(tenure_years) AS t_base, count(*) FILTER (WHERE tenure_years < 0) AS t_bad,
                count(product_count) AS p_base, count(*) FILTER (WHERE product_count < 1 OR product_count > 15) AS p_bad
         FROM feature_versions GROUP BY feature_date),
dup AS (SELECT feature_date, coalesce(sum(n) FILTER (WHERE MemberID IS NOT NULL AND n > 1), 0) AS dups FROM k GROUP BY feature_date),
c AS (
  SELECT feature_date, 1 AS o, 'not_null' AS "check", null_ids AS u, rows_all AS b FROM base
  UNION ALL SELECT b.feature_date, 2, 'unique', d.dups, b.keyed FROM base b JOIN dup d ON d.feature_date = b.feature_date
  UNION ALL SELECT feature_date, 3, 'tenure_min', t_bad, t_base FROM base
  UNION ALL SELECT feature_date, 4, 'product_count_range', p_bad, p_base FROM base),
r AS (SELECT feature_date, "check", CASE WHEN u = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(u AS BIGINT) AS unexpected_count,
             CASE WHEN b > 0 THEN 100.0 * u / b ELSE 0.0 END AS unexpected_percent FROM c)
SELECT * FROM r
UNION ALL SELECT feature_date, 'churn_score_range', 'SKIP', NULL, NULL FROM base
UNION ALL SELECT feature_date, 'overall', CASE WHEN count(*) FILTER (WHERE status <> 'PASS') = 0 THEN 'PASS' ELSE 'FAIL' END,
                 count(*) FILTER (WHERE status <> 'PASS'), NULL FROM r GROUP BY feature_date
