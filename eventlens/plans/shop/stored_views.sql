-- The views in the stored history.
SELECT * FROM user_behavior WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
