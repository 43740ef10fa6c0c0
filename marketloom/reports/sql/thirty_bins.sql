-- Needs a table `observations` with an exact numeric column x.
WITH extent AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS low, if(min(x) = max(x), 1, max(x) - min(x)) AS span
    FROM observations
    HAVING count(x) > 0
), bins AS (
    SELECT *, unnest(range(30))::INT AS bin FROM extent
)
SELECT bin, low + bin * span / 30 AS lower, low + (bin + 1) * span / 30 AS upper, count(x) AS count
FROM bins
LEFT JOIN observations
       ON (x - low) * 30 >= bin * span AND ((x - low) * 30 < (bin + 1) * span OR bin = 29)
GROUP BY bin, low, span
ORDER BY bin
