"""Relational building blocks of the billing report: DataFrame in, DataFrame out.

Operators never create a session or run an action; they only extend the logical plan.
"""
