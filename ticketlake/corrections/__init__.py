"""Bulk ticket corrections: field-level diffs, edit permissions and the approval workflow."""
