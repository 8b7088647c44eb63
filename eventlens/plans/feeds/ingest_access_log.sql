SELECT seq, ip, user_name, epoch_s * 1000 AS epoch_ms, http_method, url,
    make_timestamp(epoch_s * 1000000)::DATE AS event_date
FROM $requests
