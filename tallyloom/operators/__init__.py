"""DataFrame-in, DataFrame-out operators.

Operators are lazy: they only build plans, except where a loop needs to know
when to stop (the pointer-doubling walk in :mod:`tallyloom.operators.hierarchy`).
"""
