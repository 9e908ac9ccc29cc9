"""Read the lender's inputs from CSV files or stored tables, and write predictions and feature tables."""
