"""Taxi trip reports, implemented as DataFrame transformations.

Unless documented otherwise, functions take typed trips and include duplicates, reversals with
negative amounts and trips from any year.
"""
