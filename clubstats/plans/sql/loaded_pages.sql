-- Each activity page that was fetched without an error, once.
SELECT DISTINCT * FROM raw_activity WHERE page_error IS NULL
