"""Customer risk scoring from payment transactions on Spark.

The package is layered, with each layer building on those listed before it:

- ``functions``: SQL expressions for timestamps, numbers and literals
- ``sources``: table I/O and the shared scratch directory
- ``operators``: DataFrame transformations and fitted models
- ``jobs`` and ``streaming``: end-to-end jobs from input paths to output paths
- ``plans``: named queries over a directory of the lender's tables
"""

__version__ = "0.1.0"
