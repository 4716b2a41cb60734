"""End-to-end jobs that combine operators and classifiers to read inputs and write outputs and reports."""
