"""Matrix factorization models, recommendation serving, fallbacks and evaluation."""
