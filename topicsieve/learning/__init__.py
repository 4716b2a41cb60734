"""Train, tune and apply one classifier per collection, processing all collections together."""
