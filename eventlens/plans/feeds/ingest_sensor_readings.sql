SELECT seq, sensor_id, epoch_s, temperature, make_timestamp(epoch_s * 1000000)::DATE AS event_date
FROM $readings
