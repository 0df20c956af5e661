"""DuckDB reference queries for the jobs that explain the saved tree models.

Shapley values are computed directly from their definition, as a sum over all coalitions of a tree's
features. Each coalition is encoded as a bitmask of the tree levels that split on its features.
"""

from fraudsieve.columns import FEATURES
from fraudsieve.plans.inputs_sql import REACHED_LEAVES, format_each


def _attribution_ctes(model_weight: str) -> str:
    return f"""{REACHED_LEAVES},
players AS (
    SELECT tree_id, feature, sum(1 << level)::BIGINT AS mask, count(*) OVER (PARTITION BY tree_id)::INT AS n
    FROM levels GROUP BY tree_id, feature),
coalitions AS MATERIALIZED (
    SELECT tree_id, leaf AS coalition, count(*) FILTER ((leaf & mask) = mask)::INT AS size
    FROM leaves JOIN players USING (tree_id) WHERE {model_weight} > 0
    GROUP BY tree_id, leaf HAVING bool_and((leaf & mask) IN (0, mask))),
sides AS (
    SELECT tree_id, leaf, level, {model_weight} * leaf_value AS leaf_value,
        sum(weight) OVER (PARTITION BY tree_id, level, leaf % (2 << level))
            / sum(weight) OVER (PARTITION BY tree_id, level, leaf % (1 << level)) AS share
    FROM leaves JOIN levels USING (tree_id)),
worth AS MATERIALIZED (
    SELECT tree_id, coalition, leaf & coalition AS known, sum(leaf_value * chance) AS worth FROM (
        SELECT tree_id, coalition, leaf, leaf_value, product(if((coalition >> level) % 2 = 1, 1, share)) AS chance
        FROM coalitions JOIN sides USING (tree_id) GROUP BY ALL)
    GROUP BY ALL),
joining AS MATERIALIZED (
    SELECT tree_id, leaf, feature, coalition, coalition | mask AS larger,
        factorial(size) * factorial(n - size - 1) / factorial(n) AS share
    FROM leaves JOIN players USING (tree_id) JOIN coalitions USING (tree_id) WHERE (coalition & mask) = 0),
shapley AS MATERIALIZED (
    SELECT j.tree_id, leaf, feature, sum(share * (b.worth - a.worth)) AS part
    FROM joining j
    JOIN worth a ON a.tree_id = j.tree_id AND a.coalition = j.coalition AND a.known = (leaf & j.coalition)
    JOIN worth b ON b.tree_id = j.tree_id AND b.coalition = larger AND b.known = (leaf & larger)
    GROUP BY ALL),
base AS (SELECT coalesce(sum(worth), 0) AS base_value FROM worth WHERE coalition = 0),
parts AS MATERIALIZED (
    SELECT txn_id, profile_id, target, feature, max(feature_value) AS feature_value, sum(part) AS attribution
    FROM (
        SELECT txn_id, profile_id, target, feature, feature_value, 0 AS part FROM feature_values
        UNION ALL SELECT txn_id, profile_id, target, feature, NULL, part
        FROM reached JOIN shapley USING (tree_id, leaf))
    GROUP BY ALL),
ranking AS (
    SELECT feature, coalesce(avg(abs(attribution)), 0) AS importance,
        row_number() OVER (ORDER BY round(importance, 9) DESC, feature) AS importance_rank
    FROM feature_list LEFT JOIN parts USING (feature) GROUP BY feature),
wide AS (
    SELECT txn_id, profile_id, base_value, coalesce(sum(attribution) FILTER (feature IS NULL), 0) AS margin,
        {format_each("sum(if(feature = '{0}', attribution, 0)) AS {0}", FEATURES)}
    FROM base, (
        SELECT txn_id, profile_id, feature, attribution FROM parts
        UNION ALL SELECT txn_id, profile_id, NULL, sum({model_weight} * leaf_value) FROM reached GROUP BY ALL)
    GROUP BY ALL)"""


_MAIN_CTES = _attribution_ctes("if(model = 'main', 1, 0)")
_ENSEMBLE_CTES = _attribution_ctes(
    "if(model = 'main', 0.66, if(model IN ('a', 'b', 'c'), 0.34 / 3, 0))"
)

MAIN_MODEL_ATTRIBUTIONS = f"WITH {_MAIN_CTES} SELECT * FROM wide"

ENSEMBLE_ATTRIBUTIONS = f"WITH {_ENSEMBLE_CTES} SELECT * FROM wide"

EXPLAIN_MAIN_MODEL = f"WITH {_MAIN_CTES} SELECT * FROM ranking"

EXPLAIN_ENSEMBLE = f"WITH {_ENSEMBLE_CTES} SELECT * FROM ranking"

ATTRIBUTION_DEPENDENCE = f"""
WITH {_MAIN_CTES}
SELECT txn_id, profile_id, feature, importance_rank, feature_value, attribution
FROM parts JOIN ranking USING (feature) WHERE importance_rank <= 6"""

ATTRIBUTION_WATERFALL = f"""
WITH {_MAIN_CTES}
SELECT target, row_number() OVER walk AS step_no, txn_id, profile_id, feature, feature_value, attribution,
    base_value, base_value + sum(attribution) OVER walk AS running_margin
FROM base, (
    SELECT * FROM parts WHERE target IN (0, 1)
    QUALIFY rank() OVER (PARTITION BY target ORDER BY txn_id, profile_id) = 1)
WINDOW walk AS (PARTITION BY target ORDER BY round(abs(attribution), 9) DESC, feature)"""

ATTRIBUTION_SUMMARY = f"""
WITH {_ENSEMBLE_CTES}
SELECT feature, importance_rank, importance, min(attribution) AS attribution_min,
    quantile_cont(attribution, 0.25) AS attribution_q1, median(attribution) AS attribution_median,
    quantile_cont(attribution, 0.75) AS attribution_q3, max(attribution) AS attribution_max,
    if(attribution_max - attribution_min >= 1e-9 AND max(feature_value) - min(feature_value) >= 1e-9,
        corr(feature_value, attribution), NULL) AS value_correlation
FROM ranking LEFT JOIN parts USING (feature) WHERE importance_rank <= 20
GROUP BY feature, importance_rank, importance"""
