"""Candidate models and their hyperparameter grids, in the format ``Settings`` expects."""

# Exhaustive grid search: several thousand model fits, intended for a cluster.
EXHAUSTIVE_MODELS = {
    "logistic": {
        "kind": "logistic",
        "grids": {
            "wide": {"c": [0.1, 0.5, 1.0, 5.0, 10.0], "penalty": ["l1", "l2"]},
            "narrow": {"c": [0.5, 1.0, 2.0, 5.0]},
            "fine": {
                "c": [0.8, 1.0, 1.2, 1.5, 2.0],
                "iteration_limit": [800, 1000, 1200],
            },
        },
    },
    "forest": {
        "kind": "forest",
        "grids": {
            "wide": {
                "trees": [100, 200, 300],
                "max_depth": [5, 10, 15, 20],
                "min_leaf_rows": [1, 2, 4],
            },
            "narrow": {
                "trees": [150, 200, 250],
                "max_depth": [10, 15, 20],
                "min_leaf_rows": [1, 2],
            },
            "fine": {"trees": [180, 200, 220], "max_depth": [12, 15, 18]},
        },
    },
    # Gradient boosting regularized by row and feature subsampling.
    "boosted_a": {
        "kind": "boosted",
        "grids": {
            "wide": {
                "trees": [100, 200, 300],
                "max_depth": [3, 5, 7, 9],
                "learning_rate": [0.01, 0.1, 0.3],
                "row_share": [0.7, 0.8, 1.0],
                "feature_share": [0.7, 0.8, 1.0],
            },
            "narrow": {
                "trees": [150, 200, 250],
                "max_depth": [5, 7, 9],
                "learning_rate": [0.05, 0.1, 0.15],
                "row_share": [0.8, 0.9],
                "feature_share": [0.8, 0.9],
            },
            "fine": {
                "trees": [180, 200, 220],
                "max_depth": [6, 7, 8],
                "learning_rate": [0.08, 0.1, 0.12],
            },
        },
    },
    # Gradient boosting regularized by minimum leaf size.
    "boosted_b": {
        "kind": "boosted",
        "min_leaf_rows": 20,
        "grids": {
            "wide": {
                "trees": [100, 200, 300],
                "max_depth": [3, 5, 6, 7],
                "learning_rate": [0.01, 0.1, 0.3],
                "min_leaf_rows": [10, 20, 30],
            },
            "narrow": {
                "trees": [150, 200, 250],
                "max_depth": [5, 7],
                "learning_rate": [0.05, 0.1],
            },
            "fine": {"trees": [180, 200, 220], "learning_rate": [0.08, 0.1, 0.12]},
        },
    },
}

# ``degree`` is a preprocessing parameter, tuned jointly with the classifier.
EXHAUSTIVE_F1_MODELS = {
    "logistic": {
        "kind": "logistic",
        "grids": {
            "f1": {
                "degree": [1, 2],
                "c": [0.5, 0.8, 1.0, 3.0],
                "iteration_limit": [400, 500, 600],
            }
        },
    },
    "forest": {
        "kind": "forest",
        "grids": {
            "f1": {"degree": [1, 2], "trees": [100, 120, 150], "max_depth": [6, 8, 10]}
        },
    },
    "tree": {
        "kind": "tree",
        "grids": {
            "f1": {
                "degree": [1, 2],
                "max_depth": [7, 9, 11],
                "min_leaf_rows": [1, 2, 4],
            }
        },
    },
    "boosted": {
        "kind": "boosted",
        "grids": {
            "f1": {
                "degree": [1, 2],
                "trees": [100, 150, 200],
                "max_depth": [7, 9, 11],
                "learning_rate": [0.3, 0.5, 0.7],
            }
        },
    },
}

# Default grid search: two candidates per model family and grid, with 100 trees in every forest and boosted model.
SHALLOW_BOOSTING = {"kind": "boosted", "max_depth": 2, "learning_rate": 0.2}
CONVERGED_LOGISTIC = {"kind": "logistic", "tolerance": 1e-6}

MODELS = {
    "logistic": {
        **CONVERGED_LOGISTIC,
        "grids": {"wide": {"c": [0.1, 10.0]}, "narrow": {"c": [0.5, 2.0]}},
    },
    "forest": {
        "kind": "forest",
        "grids": {"wide": {"max_depth": [4, 6]}, "narrow": {"min_leaf_rows": [1, 10]}},
    },
    "boosted_a": {
        **SHALLOW_BOOSTING,
        "row_share": 0.8,
        "grids": {
            "wide": {"feature_share": [0.3, 0.7]},
            "narrow": {"learning_rate": [0.1, 0.3]},
        },
    },
    "boosted_b": {
        **SHALLOW_BOOSTING,
        "min_leaf_rows": 20,
        "grids": {"wide": {"max_depth": [1, 2]}, "narrow": {"min_leaf_rows": [10, 30]}},
    },
}

F1_MODELS = {
    "logistic": {
        **CONVERGED_LOGISTIC,
        "grids": {"f1": {"degree": [1, 2], "c": [0.5, 3.0]}},
    },
    "forest": {
        "kind": "forest",
        "grids": {"f1": {"degree": [1, 2], "max_depth": [4, 6]}},
    },
    "tree": {
        "kind": "tree",
        "min_leaf_rows": 20,
        "grids": {"f1": {"degree": [1, 2], "max_depth": [5, 7]}},
    },
    "boosted": {
        **SHALLOW_BOOSTING,
        "grids": {"f1": {"degree": [1, 2], "learning_rate": [0.1, 0.3]}},
    },
}

# Hyperparameter candidates for the model under review.
REVIEWED_MODEL = {**SHALLOW_BOOSTING, "grids": {"f1": {"learning_rate": [0.1, 0.3]}}}
