-- Per landing day and endpoint: calls, successes, failures, timeouts, retries and distinct urls.
SELECT ingest_date, endpoint,
       CAST(count(*) AS BIGINT) AS calls,
       CAST(count(*) FILTER (WHERE status = 200 AND body IS NOT NULL) AS BIGINT) AS succeeded,
       CAST(count(*) - count(*) FILTER (WHERE status = 200 AND body IS NOT NULL) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS timeouts,
       CAST(count(*) FILTER (WHERE attempts > 1) AS BIGINT) AS retried,
       CAST(count(DISTINCT url) AS BIGINT) AS distinct_urls
FROM api_responses GROUP BY ingest_date, endpoint
