"""Dashboard analytics over the delivery marts.

Each widget of the sales, category, segment, cohort and income views is a
DataFrame operator; widget selections become parameters.  A selection of
``None`` means everything and an empty list means nothing.  The operators
read marts, which are already aggregated to months, states, categories or
cohorts, so the few global windows here (ranks over states, categories,
years) run over small inputs.
"""
