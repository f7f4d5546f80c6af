"""Training and evaluation of MLlib random forests and gradient-boosted trees on categorical features."""
