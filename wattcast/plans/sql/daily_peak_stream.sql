-- uses: feed_stream_latest_load
-- Each zone's daily peak over the latest value of every area-hour.
SELECT zone, CAST(ts_local AS DATE) AS date, max(load) AS max_load,
       CAST(arg_min(hour(ts_local), (-load, ts_local)) AS INTEGER) AS peak_hour, count(*) AS hours
FROM feed_stream_latest_load GROUP BY zone, CAST(ts_local AS DATE)
