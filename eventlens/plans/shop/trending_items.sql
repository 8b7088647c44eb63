WITH counts AS $item_window_counts, gains AS (
    SELECT this.*, coalesce(earlier.views, 0) AS previous_views, this.views - previous_views AS gain
    FROM counts AS this
    LEFT JOIN counts AS earlier
        ON earlier.item_id = this.item_id AND earlier.window_end_s = this.window_end_s - 3600
)
SELECT window_end_s,
    row_number() OVER (PARTITION BY window_end_s ORDER BY gain DESC, item_id)::INTEGER AS rank_no,
    item_id, views, previous_views, gain
FROM gains
WHERE gain > 0
QUALIFY rank_no <= 5
