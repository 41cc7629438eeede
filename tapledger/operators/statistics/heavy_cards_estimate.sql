SELECT
    lower(token) AS token, count(DISTINCT tapid) AS est_taps,
    (SELECT count(DISTINCT tapid) FROM tap WHERE token IS NOT NULL) AS n_total
FROM tap
WHERE token IS NOT NULL
GROUP BY 1
HAVING est_taps >= 0.0015 * (SELECT count(DISTINCT tapid) FROM tap WHERE token IS NOT NULL)
