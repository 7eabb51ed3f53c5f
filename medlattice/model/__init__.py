"""The dropout model: tree ensembles, scoring, exact SHAP explanations, persistence, training and maintenance."""
