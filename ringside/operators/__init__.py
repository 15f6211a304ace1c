"""DataFrame-to-DataFrame operators.

None of them brings data rows to the Spark driver; the only values read there
are fitted statistics (one row, or one row per categorical column) and single
counts, which enter later plans as literals.
"""
