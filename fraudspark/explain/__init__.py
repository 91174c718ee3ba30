"""Explanations of model scores: Shapley values, local surrogates and permutation importance."""
