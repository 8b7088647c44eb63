-- Each request with the greatest time among those that arrived before it, and its lag.
SELECT *,
    max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_s,
    greatest(latest_s, epoch_s) - epoch_s AS lag_s
FROM $requests
