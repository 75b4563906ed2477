"""DuckDB reference queries for the models that have a single exact result."""

DRIFT_TRENDS = """
    SELECT id, count(*) AS cnt, regr_slope(temperature, x) AS slope_per_day,
           regr_intercept(temperature, x) AS start_temp
    FROM (SELECT *, (epoch_us(arrived_at) - min(epoch_us(arrived_at)) OVER (PARTITION BY id)) / 86400e6 AS x
          FROM sensor_readings WHERE id IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN -100 AND 200)
    GROUP BY id HAVING max(x) > 0
"""

CLIPPED_MAXIMA = """
    WITH RECURSIVE survivors AS (
        SELECT 0 AS pass, id, temperature FROM sensor_readings
        WHERE id IS NOT NULL AND NOT isnan(temperature) AND abs(temperature) <= 99999999.99
        UNION ALL
        SELECT pass + 1, id, temperature FROM survivors WHERE pass < 10 WINDOW w AS (PARTITION BY id)
        QUALIFY abs(temperature - avg(temperature) OVER w) <= 3 * stddev_pop(temperature) OVER w + 0.000001)
    SELECT id, min(n) AS kept, max(n) - min(n) AS discarded, arg_max(highest, pass) AS max_temp,
           CAST(count(DISTINCT n) - 1 AS INT) AS rounds
    FROM (SELECT id, pass, count(*) AS n, max(temperature) AS highest FROM survivors GROUP BY ALL) GROUP BY id
"""
