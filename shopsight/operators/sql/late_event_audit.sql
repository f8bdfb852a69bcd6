-- Per UTC arrival date: distinct events, events over an hour late, worst lateness in seconds.
WITH ev AS (SELECT DISTINCT event_id, event_time, ingested_at FROM order_status_log),
x AS (SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date,
             epoch_us(ingested_at) - epoch_us(event_time) AS lateness_us FROM ev)
SELECT ingest_date, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE lateness_us > 3600000000) AS BIGINT) AS late_events,
       CAST(trunc(max(lateness_us) / 1000000) AS BIGINT) AS max_lateness_seconds
FROM x GROUP BY 1
