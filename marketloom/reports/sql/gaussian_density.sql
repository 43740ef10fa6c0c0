-- Needs a table `observations` with a numeric column x.
WITH shape AS (
    SELECT min(x)::DOUBLE AS low, (max(x) - min(x))::DOUBLE AS span, count(x) AS n,
           stddev_samp(x) * pow(greatest(count(x), 1), -0.2) AS h
    FROM observations
    HAVING min(x) < max(x)
), grid AS (
    SELECT *, low + point * span / 199 AS place
    FROM (SELECT *, unnest(range(200))::INT AS point FROM shape)
), counted AS (
    SELECT x, count(*) AS copies FROM observations GROUP BY x
), curve AS (
    SELECT *, (SELECT sum(copies * exp(-pow((place - x) / h, 2) / 2)) FROM counted)
               / (n * h * sqrt(2 * pi())) AS height
    FROM grid
)
SELECT point, place AS x, if(height < 1e-12, 0, height) AS density,
       density * n * span / 30 AS scaled_count
FROM curve
ORDER BY point
