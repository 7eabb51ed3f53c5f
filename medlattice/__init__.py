"""Clinical-trial dropout risk and hospital revenue-cycle analytics on PySpark."""

__version__ = "0.1.0"
