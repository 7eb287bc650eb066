"""Individual mediation and rating steps, each run on a full dataset.

Use these to trace an unexpected total to a specific rule. They show which rows pass a filter, what
a join adds, and how often a rule maps one value to another.
"""
