"""Readers for statement tables, landed CSV folders and the ledger."""
