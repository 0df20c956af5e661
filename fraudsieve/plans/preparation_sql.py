"""DuckDB reference queries for the preparation jobs that involve no random sampling."""

from fraudsieve.columns import FEATURES
from fraudsieve.plans.inputs_sql import (
    FEATURE_ROWS,
    IS_TRAIN,
    format_each,
    safe_divide_sql,
)

SPLIT_REPORT = f"""
SELECT coalesce(holdout, 'train') AS split, count(*) AS n_rows, sum(target)::BIGINT AS fraud_rows,
    avg(target) AS fraud_rate, count(*) / sum(count(*)) OVER () AS row_share,
    {safe_divide_sql("sum(target)", "sum(sum(target)) OVER ()")} AS fraud_share
FROM transfers LEFT JOIN (SELECT DISTINCT txn_id, holdout FROM holdout_scores) USING (txn_id)
WHERE target IN (0, 1) GROUP BY split"""

CLASS_WEIGHTS = f"""
WITH training AS (SELECT txn_id, target, count(*) OVER (PARTITION BY target) AS size FROM transfers WHERE {IS_TRAIN})
SELECT txn_id, target, count(*) OVER () / (2 * size) AS half_total_weight, max(size) OVER () / size AS balanced_weight,
    if(target = 0, 1, sum(1 - target) OVER () / size) AS fraud_scale_weight
FROM training"""

_SCALING = "coalesce(avg({0}), 0) AS {0}_shift, if(min({0}) < max({0}), stddev_pop({0}), 1) AS {0}_scale"
STANDARDIZE_FEATURES = f"""
WITH {FEATURE_ROWS}, scaling AS (SELECT {format_each(_SCALING, FEATURES)} FROM features WHERE {IS_TRAIN})
SELECT txn_id, profile_id, {IS_TRAIN} AS is_train, {format_each("({0} - {0}_shift) / {0}_scale AS {0}", FEATURES)}
FROM features, scaling"""

SELECT_FEATURES_ANOVA = f"""
WITH {FEATURE_ROWS},
centred AS (
    SELECT feature, target, feature_value AS x, avg(x) OVER (PARTITION BY feature) AS overall,
        avg(x) OVER class AS own, min(x) OVER class < max(x) OVER class AS varies
    FROM feature_values WHERE {IS_TRAIN} WINDOW class AS (PARTITION BY feature, target)),
scored AS (
    SELECT feature, min(x) < max(x) AS differs,
        if(bool_or(varies), sum((own - overall) ** 2) / (sum((x - own) ** 2) / (count(*) - 2)), NULL) AS f_score
    FROM centred GROUP BY feature HAVING count(DISTINCT target) = 2)
SELECT feature, feature_no, f_score,
    row_number() OVER (
        ORDER BY coalesce(printf('%.6e', f_score)::DOUBLE, if(differs, 'inf'::DOUBLE, -1)) DESC, feature_no DESC
    ) AS score_rank,
    score_rank <= 30 AS selected
FROM feature_list LEFT JOIN scored USING (feature)"""

MINORITY_NEIGHBOURS = f"""
WITH {FEATURE_ROWS}, frauds AS (SELECT * FROM features WHERE target = 1 AND {IS_TRAIN}),
pairs AS (
    SELECT a.txn_id, a.profile_id, b.txn_id AS neighbour_txn_id, b.profile_id AS neighbour_profile_id,
        sqrt({format_each("(a.{0} - b.{0}) ** 2", FEATURES, " + ")}) AS distance
    FROM frauds a, frauds b WHERE a.txn_id != b.txn_id OR a.profile_id != b.profile_id)
SELECT txn_id, profile_id,
    row_number() OVER (
        PARTITION BY txn_id, profile_id ORDER BY distance, neighbour_txn_id, neighbour_profile_id) AS neighbour_rank,
    neighbour_txn_id, neighbour_profile_id, distance
FROM pairs QUALIFY neighbour_rank <= 3"""
