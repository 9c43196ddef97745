"""Admission models: encoding, training, persistence, scoring and hold-out evaluation on Spark ML."""
