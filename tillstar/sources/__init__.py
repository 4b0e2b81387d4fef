"""Inputs and stored outputs: tables, delivered CSV files, committed layers, the mart, JDBC."""
