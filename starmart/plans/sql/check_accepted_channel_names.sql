SELECT channel_name, count(*) AS rows
FROM dim_channel
WHERE channel_name IS NOT NULL AND channel_name NOT IN ('in-store', 'web', 'mobile app')
GROUP BY channel_name
