"""Revenue-cycle reports over the claim ledger. Each report takes DataFrames and returns a DataFrame.

In all reports, strings are matched exactly, null keys form their own group, and null amounts are treated as 0.
Rates are unrounded percentages computed from two sums, and are null when the denominator is 0.
"""
