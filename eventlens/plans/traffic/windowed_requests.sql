-- Each request, once for every sliding minute that holds it.
SELECT *, floor(epoch_s / 5)::BIGINT * 5 + unnest(generate_series(5, 60, 5)) AS window_end_s
FROM $requests
