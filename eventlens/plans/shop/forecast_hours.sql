-- The items and hours that item_views_forecast predicts, with their true counts.
WITH hours AS (
    SELECT item_id, floor(epoch_s / 3600)::BIGINT * 3600 + 3600 AS end_s, count(*) AS views
    FROM $stored_views
    GROUP BY ALL
)
SELECT previous.item_id, previous.end_s + 3600 AS hour_end_s, previous.views AS previous_views,
    coalesce(actual.views, 0) AS actual_views
FROM hours AS previous
LEFT JOIN hours AS actual
    ON actual.item_id = previous.item_id AND actual.end_s = previous.end_s + 3600
WHERE (SELECT max(end_s) FROM hours) - hour_end_s BETWEEN 0 AND 23 * 3600
