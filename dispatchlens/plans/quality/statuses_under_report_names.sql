SELECT seq, device_id, creation_time AS TIME_OF_MOST_RECENT_CON_STAT, status AS MOST_RECENT_CON_STAT
FROM connectivity_status
