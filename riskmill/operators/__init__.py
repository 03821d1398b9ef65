"""DataFrame transformations and the models fitted from them.

Operators that take ``transactions`` expect the output of ``sources.tables.clean_transactions``.
"""
