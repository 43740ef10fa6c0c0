"""PySpark analytics for online marketplace orders.

The packages ``plans``, ``reports``, ``quality``, ``streaming``, ``models`` and ``recipes``
export entry points of the form ``job(spark, source, **options) -> DataFrame``. Their modules
expose the same logic as DataFrame transformations, built from the column expressions in
``functions``, the table operators in ``operators`` and the readers and writers in
``sources``.
"""

__version__ = "0.1.0"
