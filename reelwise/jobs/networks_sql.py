"""DuckDB SQL that scores a saved network with a layer-by-layer forward pass."""

from reelwise.plans.plans_sql import FEATURES_CTE

# CTE template that appends a layer's activations to the named inputs in the table `known`.
_LAYER = """
with_{layer} AS (
    FROM {known}
    UNION ALL
    SELECT row_id, '{layer}_' || unit_no, {activation}
    FROM (SELECT row_id, unit_no, sum(weight * signal) AS x
          FROM {known} JOIN network_weights USING (input_name) WHERE layer_name = '{layer}' GROUP BY ALL)
)"""

SCORE_SAVED_NETWORK = f"""WITH {FEATURES_CTE},
inputs AS (
    SELECT row_id, feature AS input_name, if(feature IN ('year', 'month', 'budget', 'runtime'), scaled, raw) AS signal
    FROM features WHERE signal <> 0
    UNION ALL SELECT row_id, 'bias', 1 FROM cohort
),
{_LAYER.format(layer="category", known="inputs", activation="tanh(x)")},
{_LAYER.format(layer="text", known="with_category", activation="greatest(x, 0)")},
{_LAYER.format(layer="hidden", known="with_text", activation="tanh(x)")},
{_LAYER.format(layer="output", known="with_hidden", activation="1 / (1 + exp(-x))")}
SELECT row_id, signal AS probability, (signal > 0.5)::INT AS prediction
FROM with_output WHERE input_name = 'output_1'"""
