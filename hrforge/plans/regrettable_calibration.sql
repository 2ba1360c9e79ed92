-- Flip the fewest flags, smallest key hash first, so that round(0.3 n) exits are regrettable.
WITH ids AS (
  SELECT event_id, bool_or(is_regrettable) AS is_regrettable, coalesce(bool_or(is_regrettable), false) AS t
  FROM (SELECT DISTINCT * FROM workforce_events WHERE event_type = 'term_voluntary') e GROUP BY event_id
), tot AS (
  SELECT CAST(round(0.3 * count(*)) AS BIGINT) - count(*) FILTER (WHERE t) AS need FROM ids
), ranked AS (
  SELECT ids.*, need,
         row_number() OVER (PARTITION BY CASE WHEN need < 0 THEN t ELSE NOT t END
                            ORDER BY CAST(('0x' || substr(md5(event_id), 1, 8)) AS BIGINT), event_id) AS rk,
         CASE WHEN need < 0 THEN t ELSE NOT t END AS cand
  FROM ids, tot
)
SELECT event_id, is_regrettable,
       CASE WHEN cand AND rk <= abs(need) THEN NOT t ELSE t END AS calibrated,
       cand AND rk <= abs(need) AS flipped
FROM ranked
