"""DataFrame-to-DataFrame operators over the demand tables.

Every operator takes DataFrames and returns a lazy DataFrame, so operators
compose with ``DataFrame.transform`` and Catalyst optimises the whole chain.
"""
