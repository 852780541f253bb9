"""Logical plans of the ledger build and the reports, as DataFrame -> DataFrame functions."""
