-- Rows of the newest feature_date in feature_versions.
SELECT * FROM feature_versions
WHERE CAST(feature_date AS DATE) = (SELECT max(CAST(feature_date AS DATE)) FROM feature_versions)
