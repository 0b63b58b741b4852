"""Schemas, constants and Column expressions shared by the operators."""
