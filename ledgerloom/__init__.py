"""Finance and operations back-office reporting on PySpark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` and
``sinks`` the readers and writers, ``plans`` the batch jobs and ``streaming`` the incremental jobs.
"""

__version__ = "0.1.0"
