-- Uses: stratospheric_flags
WITH samples AS (
    SELECT is_stratospheric AS truth, round(ch4_drymole, 6) AS ch4
    FROM stratospheric_flags
    WHERE alt_gin > 6000
), scores AS (
    SELECT threshold::INT AS threshold,
        count(*) FILTER (ch4 < threshold AND truth) AS n_true_pos,
        count(*) FILTER (ch4 < threshold AND NOT truth) AS n_false_pos,
        count(*) FILTER (ch4 >= threshold AND truth) AS n_false_neg,
        count(*) FILTER (ch4 >= threshold AND NOT truth) AS n_true_neg,
        if(n_true_pos = 0, 0, 2 * n_true_pos / (2 * n_true_pos + n_false_pos + n_false_neg)) AS f1
    FROM range(1800, 2001) candidates(threshold) LEFT JOIN samples ON true
    GROUP BY candidates.threshold
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS is_best FROM scores
