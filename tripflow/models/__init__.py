"""Prediction, clustering and anomaly detection models.

Every model aggregates its input to counts in one pass and is then fitted on those counts, so
training uses all rows without iterating over data that grows with the row count.
"""
