"""Readers for the lender's source tables and writers for output tables, reports and JSON documents."""
