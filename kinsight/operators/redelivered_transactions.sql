-- Reference SQL (DuckDB) for redelivered_transactions: transactions seen on two or more event dates.
SELECT transaction_id, min(event_date) AS first_event_date, max(event_date) AS last_event_date,
  CAST(count(DISTINCT event_date) AS BIGINT) AS event_dates, CAST(count(*) AS BIGINT) AS log_rows
FROM ad_impressions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(DISTINCT event_date) > 1
