SELECT delivery, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS record_count,
    count(*) - count(raw) AS rejected, (count(*) - count(raw)) / count(*) AS reject_rate
FROM matched
GROUP BY ALL
