"""Data quality jobs: pre-load validation, warehouse audits and source-to-warehouse reconciliation."""
