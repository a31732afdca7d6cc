"""stationkit: PySpark analyses of a daily weather-station archive.

Subpackages: ``sources`` (readers and writers), ``functions`` (column
expressions), ``operators`` (the analyses), ``streaming`` (jobs over
arriving year files) and ``plans`` (named end-to-end jobs).
"""

__version__ = "0.1.0"
