"""The deterministic sampling queries in DuckDB SQL."""

from lapsewatch.queries.common_sql import IS_WELL_FORMED_WINDOW
from lapsewatch.queries.features_sql import FEATURE_MANIFEST
from lapsewatch.queries.sequences_sql import FIXED_WINDOW_SEQUENCES

VALID_WINDOWS = (
    f"SELECT * FROM window_samples WHERE label IN (0, 1) AND {IS_WELL_FORMED_WINDOW}"
)

MINORITY_NEIGHBOURS = f"""
WITH usable AS MATERIALIZED ({VALID_WINDOWS}),
minority AS MATERIALIZED (
  SELECT window_id, flatten(x) AS cells FROM usable WHERE label = (SELECT (avg(label) <= 0.5)::INT FROM usable)),
nearest AS (
  SELECT window_id, min_by({{'neighbour_id': other, 'distance': distance}}, (round(distance, 6), other), 3) AS found
  FROM (SELECT a.window_id, b.window_id AS other, list_distance(a.cells, b.cells) AS distance
        FROM minority a JOIN minority b ON a.window_id <> b.window_id)
  GROUP BY window_id)
SELECT window_id, generate_subscripts(found, 1)::INT AS neighbour_rank, unnest(found, recursive := true) FROM nearest"""

_REBALANCED_COUNT = "CASE WHEN windows >= 4 THEN greatest(windows, 2 * max(windows) OVER () // 5) ELSE windows END"

CLASS_WEIGHTS = f"""
SELECT *, sum(windows) OVER () / (2 * windows) * (1 + 5 * label) AS plain_weight,
       sum(balanced_windows) OVER () / (2 * balanced_windows) * (1 + 5 * label) AS weight
FROM (SELECT *, {_REBALANCED_COUNT} AS balanced_windows
      FROM (SELECT label, count(*) AS windows FROM ({VALID_WINDOWS}) GROUP BY label))"""

TRAINING_SET_BUILD = f"""
WITH sizes AS (
  SELECT count(*) AS n, count(*) FILTER (label = 1) AS ones, (n + 4) // 5 AS test,
         (2 * test * ones + n) // (2 * n) AS test_ones
  FROM ({FIXED_WINDOW_SEQUENCES}) WHERE label IN (0, 1)),
sides AS (
  SELECT unnest([0, 1]) AS label, unnest([test - test_ones, test_ones]) AS held_out,
         unnest([n - ones - test + test_ones, ones - test_ones]) AS windows,
         (SELECT count(*)::INT FROM ({FEATURE_MANIFEST})) AS features
  FROM sizes)
SELECT 'train' AS split, label, windows AS real_windows, balanced - windows AS synthetic_windows, features,
       sum(balanced) OVER () / (2 * balanced) * (1 + 5 * label) AS weight
FROM (SELECT *, {_REBALANCED_COUNT} AS balanced FROM sides WHERE windows > 0)
UNION ALL
SELECT 'test', label, held_out, 0, features, NULL FROM sides WHERE held_out > 0"""
