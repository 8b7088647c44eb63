WITH live AS (
    SELECT *,
        row_number() OVER (PARTITION BY window_end_s ORDER BY requests DESC, url)::INTEGER
            AS rank_no
    FROM $url_counts_late_drop
)
SELECT window_end_s, rank_no, live.url AS live_url, live.requests AS live_requests,
    final.url AS final_url, final.requests AS final_requests
FROM $url_ranking AS final
LEFT JOIN live USING (window_end_s, rank_no)
WHERE live.url IS DISTINCT FROM final.url OR live.requests IS DISTINCT FROM final.requests
