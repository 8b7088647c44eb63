WITH once AS (
    SELECT DISTINCT user_id, event_id, epoch_us(ts) AS time_us, event_type
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
), followed AS (
    SELECT *, time_us + 6 * 3600 * 1000000::BIGINT AS deadline_us,
        lead(event_type, 1) OVER history AS type_2, lead(time_us, 1) OVER history AS time_2,
        lead(event_type, 2) OVER history AS type_3, lead(time_us, 2) OVER history AS time_3
    FROM once
    WINDOW history AS (PARTITION BY user_id ORDER BY time_us, event_id, event_type)
), stepped AS (
    SELECT *,
        CASE
            WHEN (time_2 < deadline_us AND type_2 = 'click') IS NOT TRUE THEN 1
            WHEN (time_3 < deadline_us AND type_3 = 'purchase') IS NOT TRUE THEN 2
            ELSE 3
        END AS steps_matched
    FROM followed
    WHERE event_type = 'view'
)
SELECT user_id, event_id AS start_event_id, time_us AS start_us,
    CASE
        WHEN steps_matched = 3 THEN 'matched'
        WHEN [time_2, time_3][steps_matched] < deadline_us THEN 'discarded'
        ELSE 'timeout'
    END AS status,
    steps_matched, [time_us, time_2, time_3][steps_matched] AS last_us
FROM stepped
