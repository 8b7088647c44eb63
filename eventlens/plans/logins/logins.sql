-- The login events that have a user and a time.
SELECT *, event_type IS NOT DISTINCT FROM 'fail' AS failed
FROM login_events
WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
