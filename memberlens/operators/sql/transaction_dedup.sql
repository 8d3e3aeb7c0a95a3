-- Each transaction once (repeated loads are identical copies).
SELECT DISTINCT * FROM txns_raw
