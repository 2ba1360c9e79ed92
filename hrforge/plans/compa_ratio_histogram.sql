-- Ten bins of the latest compa-ratio per employee, clipped to [0.7, 1.4]; edges compared exactly.
WITH c AS (SELECT DISTINCT * FROM compensation),
latest AS (SELECT employee_id, compa_ratio FROM (
  SELECT employee_id, compa_ratio, row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, comp_id DESC) rn
  FROM c WHERE effective_date IS NOT NULL AND compa_ratio IS NOT NULL) x WHERE rn = 1),
b AS (
  SELECT least(CAST((CAST(least(greatest(compa_ratio, 0.7), 1.4) AS DECIMAL(18, 10)) - 0.7) * 10000000000 AS BIGINT) // 700000000 + 1, 10) AS bin
  FROM latest
), n AS (SELECT bin, count(*) AS k FROM b GROUP BY 1),
bins AS (SELECT CAST(i AS BIGINT) AS bin FROM range(1, 11) t(i))
SELECT bins.bin, round(0.7 + (bins.bin - 1) * 0.07, 10)::DOUBLE AS bin_low, round(0.7 + bins.bin * 0.07, 10)::DOUBLE AS bin_high,
       CAST(coalesce(n.k, 0) AS BIGINT) AS employee_count,
       CAST(coalesce(n.k, 0) AS DOUBLE) / (SELECT count(*) FROM b) AS share
FROM bins LEFT JOIN n ON n.bin = bins.bin
