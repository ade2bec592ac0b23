"""PySpark warehouse for an insurer's monthly customer, policy and holding feeds:
file checks, history reloads, a validated star schema, RFM segmentation and reports."""
