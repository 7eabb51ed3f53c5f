"""Brute-force reference implementations of model scoring and Shapley values for a single record."""

import math
from itertools import combinations

from medlattice.sources.inputs import PERCENT_INPUTS, VISIT1_INPUTS, VISIT2_INPUTS


def feature_values(record, features):
    values = {name: None if value != value else value for name, value in record.items()}
    values |= {
        name: values[name] / 100 for name in PERCENT_INPUTS if values[name] is not None
    }
    if values["age"] is not None:
        values["age"] = min(max(values["age"], 18), 90)
    if all(values[name] is None for name in VISIT1_INPUTS):
        values |= dict.fromkeys(VISIT2_INPUTS)
    values |= {
        f"{name}_missing": float(value is None) for name, value in values.items()
    }
    values |= {
        f"{name}_{values[name]}": 1.0
        for name in ("sex", "race")
        if values[name] is not None
    }
    return {name: values.get(name, 0.0) for name in features}


def next_node_id(node, values):
    value = values[node.feature]
    return (
        node.left_id
        if (node.missing_left if value is None else value < node.threshold)
        else node.right_id
    )


def find_leaf(tree, values):
    nodes, node = {node.node_id: node for node in tree}, tree[0]
    while not node.is_leaf:
        node = nodes[next_node_id(node, values)]
    return node


def margin(model, values):
    return sum(find_leaf(tree, values).leaf_value for tree in model.trees.trees)


def coalition_value(model, values, coalition):
    nodes = {node.node_id: node for node in model.trees.nodes()}

    def expected_value(node):
        if node.is_leaf:
            return node.leaf_value
        if node.feature in coalition:
            return expected_value(nodes[next_node_id(node, values)])
        return (
            sum(
                nodes[child].cover * expected_value(nodes[child])
                for child in (node.left_id, node.right_id)
            )
            / node.cover
        )

    return sum(expected_value(tree[0]) for tree in model.trees.trees)


def shapley_values(model, values):
    def shapley_value(feature):
        other_features = [name for name in model.features if name != feature]
        return sum(
            (
                coalition_value(model, values, {*coalition, feature})
                - coalition_value(model, values, coalition)
            )
            / math.comb(len(other_features), size)
            for size in range(len(other_features) + 1)
            for coalition in combinations(other_features, size)
        ) / len(model.features)

    return [shapley_value(feature) for feature in model.features]
