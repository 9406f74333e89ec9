"""Predictive models. Fitting runs Spark jobs eagerly; scoring is lazy."""
