"""Feature definitions for each loan table, and the feature matrix that joins them into one row per applicant."""
