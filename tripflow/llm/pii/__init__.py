"""Replace PII with realistic surrogates using only built-in Spark functions."""
