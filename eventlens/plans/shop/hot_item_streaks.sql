WITH marked AS (
    SELECT *, lag(window_end_s) OVER item IS DISTINCT FROM window_end_s - 300 AS starts
    FROM $hot_items_backfill
    WINDOW item AS (PARTITION BY item_id ORDER BY window_end_s)
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY item_id ORDER BY window_end_s) AS streak
    FROM marked
)
SELECT item_id, min(window_end_s) AS first_end_s, max(window_end_s) AS last_end_s,
    count(*) AS window_count, min(rank_no) AS best_rank, max(views) AS peak_views
FROM numbered
GROUP BY item_id, streak
