"""Generic DataFrame operators. They take column names as arguments and are independent of the registry schema.

Missing numeric values must be null rather than NaN; ``sources.tables.nonfinite_to_null`` handles the conversion.
The ``by`` argument lists non-null grouping columns, and the operator is applied to each group separately.
"""
